import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm.suffix_array import common_prefixes, suffix_array


def check(data: bytes):
    text = np.frombuffer(data, np.uint8)
    order, place = suffix_array(text)
    want = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == want
    assert place[order].tolist() == list(range(len(data)))
    lengths = common_prefixes(text, order, place)
    for k in range(1, len(data)):
        a, b = data[want[k - 1]:], data[want[k]:]
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert lengths[k] == n, (k, data)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=80) | st.text(alphabet="ab", max_size=120).map(str.encode)
       | st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes))
def test_equals_sorted_suffixes(data):
    check(data)


@pytest.mark.parametrize("data", [b"", b"x", b"a" * 500, b"abc" * 200, b"\0" * 40, b"ab\0" * 30])
def test_repetitive_texts(data):
    check(data)


def test_repeated_passages():
    rng = random.Random(1)
    part = bytes(rng.choices(b"abcdefgh ", k=300))
    check(part + b"x" + part[20:] + b"yz" + part[:250])
