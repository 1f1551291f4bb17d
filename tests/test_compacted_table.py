import pytest

from sparkworks.plans import traffic as T
from sparkworks.streaming import jobs as S
from sparkworks.streaming.compacted_table import CompactedTable

SCHEMA = "key STRING, n BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    table = CompactedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    table.create()
    return table


def rows(df):
    return sorted(map(tuple, df.collect()))


def batch(table, batch_id, values):
    table.write_batch(table.spark.createDataFrame(list(values.items()), SCHEMA), batch_id)


def test_folding_changes_no_row_and_repeats_nothing(table):
    assert rows(table.read()) == rows(table.stored()) == [] and not table.compact()
    batch(table, 0, {"a": 1, "b": 1})
    batch(table, 1, {"a": 3})
    assert rows(table.read()) == [("a", 3), ("b", 1)]
    assert table.compact() and not table.compact()
    assert rows(table.read()) == rows(table.stored()) == [("a", 3), ("b", 1)]
    # The last batch is processed again after the folding, then a new one comes.
    batch(table, 1, {"a": 3})
    assert not table.compact() and rows(table.read()) == [("a", 3), ("b", 1)]
    batch(table, 2, {"b": 5, "c": 1})
    table.create()
    assert rows(table.read()) == [("a", 3), ("b", 5), ("c", 1)] and table.compact()
    assert rows(table.stored()) == [("a", 3), ("b", 5), ("c", 1)]


def test_stops_between_steps_leave_the_totals(table, monkeypatch):
    batch(table, 0, {"a": 1, "b": 1})
    note = CompactedTable._note

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(CompactedTable, "_note", stop)
    with pytest.raises(KeyboardInterrupt):
        table.compact()
    with pytest.raises(KeyboardInterrupt):
        batch(table, 1, {"a": 7})           # written in part, not done
    monkeypatch.setattr(CompactedTable, "_note", note)
    assert rows(table.read()) == [("a", 1), ("b", 1)]
    assert table.compact() and rows(table.stored()) == [("a", 1), ("b", 1)]
    batch(table, 1, {"a": 7, "b": 2})
    assert rows(table.read()) == [("a", 7), ("b", 2)] and table.compact()
    assert rows(table.stored()) == [("a", 7), ("b", 2)]


def test_traffic_totals_over_restarts(spark, tmp_path):
    line = lambda sub, up, down: "\t".join(["1363157985066 ", sub, "ap", "ip", "h", "", "1", "1", up, down, "200"])
    files = [[("a.log", 1, line("1", "10", "1")), ("a.log", 2, line("2", "5", "5"))],
             [("b.log", 1, line("1", "1", "1")), ("b.log", 2, "short")], [("c.log", 1, line("3", "2", "2"))]]
    files.append(files[0])                  # delivered twice, counts twice
    (tmp_path / "in").mkdir()
    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "progress"))
    table = S.compacted_traffic_totals(spark, paths.table)
    seen = []
    for lines in files:
        spark.createDataFrame(lines, S.FLOW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(paths.source)
        S.run_until_caught_up(S.start_compacted_traffic_totals_stream(spark, paths))
        seen += lines
        want = rows(T.traffic_totals(spark.createDataFrame(seen, S.FLOW_LINES_SCHEMA)))
        assert rows(table.read()) == want
        table.compact()
        assert rows(table.stored()) == want
