import random

import pytest

from sparkworks.plans.cell_store import CellStore, run_cells_put
from sparkworks.plans.cells import apply_mutations
from sparkworks.plans.cells_sql import CELLS_APPLY_MUTATIONS_SQL
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

LOG = "seq long, op string, row_key string, family string, qualifier string, value string"


def mutations(spark, rows):
    return spark.createDataFrame(rows, LOG)


@pytest.fixture
def store(spark, tmp_path):
    made = CellStore(spark, str(tmp_path / "cells"))
    made.create(buckets=8)
    return made


def test_batches_in_any_order_give_the_state_of_the_whole_log(spark, store):
    rng = random.Random(3)
    rows = [(seq, "delete", f"r{rng.randrange(20)}", None, None, None) if rng.random() < 0.15 else
            (seq, "put", f"r{rng.randrange(20)}", rng.choice(["info", "score", "Info"]), rng.choice("ab"), str(seq)) for seq in range(300)]
    batches = [rows[:100], rows[200:], rows[90:210], rows[:40], []]      # late, overlapping, repeated and empty
    for batch in batches:
        store.apply(mutations(spark, batch))
    assert_same_rows(spark_rows(store.cells()), spark_rows(apply_mutations(mutations(spark, rows))))
    got = store.get(["r1", "r2", "none"]).collect()
    assert got and sorted(got) == sorted(r for r in store.cells().collect() if r.row_key in ("r1", "r2"))


def test_a_batch_rewrites_only_its_buckets(spark, store):
    store.apply(mutations(spark, [(i, "put", f"r{i}", "info", "a", "x") for i in range(50)]))
    _, before = store.version()
    assert len(store.apply(mutations(spark, [(60, "put", "r7", "info", "a", "y"), (61, "put", "r8", "Info", "a", "y")]))) == 1
    version, after = store.version()
    assert version == 2 and sum(before[b] != after[b] for b in before) == 1
    assert store.apply(mutations(spark, [(62, "put", None, "info", "a", "y")])) == [] and store.version()[0] == 2


def test_a_batch_that_stops_leaves_the_table_and_can_be_applied_again(spark, store, monkeypatch):
    store.apply(mutations(spark, [(1, "put", "r1", "info", "a", "x")]))
    batch = mutations(spark, [(2, "put", "r1", "info", "a", "y"), (3, "put", "r2", "info", "a", "z")])

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(CellStore, "_note", stop)
        with pytest.raises(OSError):
            store.apply(batch)
    assert [r.value for r in store.cells().collect()] == ["x"]
    store.apply(batch)
    assert sorted(r.value for r in store.cells().collect()) == ["y", "z"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stored_log(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = run_cells_put(spark, base)
    want = duck(base).execute(CELLS_APPLY_MUTATIONS_SQL)
    names = [d[0] for d in want.description]
    assert_same_rows(spark_rows(got.select(*names)), duck_rows(duck(base), CELLS_APPLY_MUTATIONS_SQL))
