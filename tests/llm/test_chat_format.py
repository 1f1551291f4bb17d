import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import chat_format as C

NODES = "tree string, conv_id long, node long, parent long, role string, text string, score double"


def walk(rows):
    """Root-to-leaf paths, one tree at a time."""
    found = {}
    for tree in {r[0] for r in rows}:
        own = {r[2]: r for r in rows if r[0] == tree}
        for leaf in set(own) - {r[3] for r in own.values()}:
            path, at = [], leaf
            while at in own and at not in path:
                path.append(at)
                at = own[at][3]
            if at not in path:
                found[tree, leaf] = path[::-1]
    return found


@settings(max_examples=10, deadline=None)
@given(parents=st.lists(st.integers(-1, 14), min_size=1, max_size=15))
def test_paths_equal_a_walk_up_each_tree(spark, parents):
    rows = [(f"t{i % 2}", 1, i, None if p < 0 else p, "user", "x", 0.0) for i, p in enumerate(parents)]
    got = {}
    for tree, leaf, node, up in C.leaf_paths(spark.createDataFrame(rows, NODES)).collect():
        got.setdefault((tree, leaf), []).append((-up, node))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == walk(rows)


def test_branches_are_ranked_and_formatted(spark):
    # Made-up replies: message 1 has three answers, one of which is answered.
    rows = [("a", 7, 1, None, "user", "Hi", None), ("a", 7, 2, 1, "assistant", "bad", 0.1),
            ("a", 7, 3, 1, "assistant", "good", 0.9), ("a", 7, 4, 1, "assistant", "fine", 0.5),
            ("a", 7, 5, 4, "user", None, 0.2)]
    nodes = spark.createDataFrame(rows, NODES)
    got = C.format_trees(nodes).orderBy("branch").collect()
    assert [C.read_turns(r.text) for r in got] == [
        [("user", "Hi"), ("assistant", "good")], [("user", "Hi"), ("assistant", "fine"), ("user", "")],
        [("user", "Hi"), ("assistant", "bad")]]
    assert [r.text[a:b] for r in got for a, b in r.loss] == ["good", "fine", "bad"]
    assert [r.branch for r in C.format_trees(nodes, branches=2).collect()] == [1, 2]


# Made-up turns with control strings, odd roles, nulls and ties.
TURNS = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "<\\|a <\\\\| 🎉 <| \\"),
         (2, 0, "a\nb+ %<|", "x"), (2, None, None, None), (None, 3, "assistant", "no id"), (3, 5, "assistant", "late"),
         (3, 2, "assistant", "early"), (3, 2, "assistant", "early"), (4, 0, "assistant", "long " * 30_000)]


def test_digests_equal_the_source_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in C.conversation_digests(C.format_trees(C.thread_tree(turns))).collect()}
    assert len(got) == 5
    for conv_id in {t[0] for t in TURNS}:
        own = sorted(((t[1] is not None, t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id),
                     key=lambda t: (t[0], t[1] or 0, t[2:]))
        said = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        learnt = "".join(text for *_, role, text in own if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_long_thread_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, extra int"
    turns = spark.createDataFrame([(1, i, "user", str(i), i) for i in range(3000)], schema)
    row = C.format_trees(C.thread_tree(turns)).collect()[0]
    assert [int(t) for _, t in C.read_turns(row.text)] == list(range(3000))
    assert C.conversation_digests(C.format_trees(C.thread_tree(turns.limit(0)))).count() == 0
