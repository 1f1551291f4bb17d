import datetime as dt


from sparkworks.plans import cells as C
from sparkworks.plans import traffic as T
from sparkworks.streaming import jobs as S


def _paths(tmp_path, quarantine=False):
    src = tmp_path / "incoming"
    src.mkdir()
    return S.StreamPaths(source=str(src), table=str(tmp_path / "table"),
                         checkpoint=str(tmp_path / "ckpt"),
                         quarantine=str(tmp_path / "bad") if quarantine else None)


def _drop(spark, rows, schema, folder, name):
    """Let one new parquet file arrive in the watched folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _line(sub, up, down, ts="1363157985066"):
    return "\t".join([ts + " ", sub, "ap", "ip", "h", "", "1", "1", up, down, "200"])


def test_traffic_stream_restart_counts_each_file_once(spark, tmp_path):
    paths = _paths(tmp_path, quarantine=True)
    schema = S.FLOW_LINES_SCHEMA
    first = [("a.log", 1, _line("111", "10", "1")), ("a.log", 2, _line("222", "5", "5")),
             ("a.log", 3, "short line")]
    second = [("b.log", 1, _line("111", "1", "1")), ("b.log", 2, _line("333", "x", "1"))]
    _drop(spark, first, schema, paths.source, "part1")
    S.run_until_caught_up(S.start_traffic_totals_stream(spark, paths))
    S.run_until_caught_up(S.start_traffic_totals_stream(spark, paths))   # nothing new: no change
    _drop(spark, second, schema, paths.source, "part2")
    _drop(spark, first, schema, paths.source, "part3")                  # file delivered twice
    S.run_until_caught_up(S.start_traffic_totals_stream(spark, paths))
    got = {r.subscriber: (r.up, r.down, r.total) for r in S.read_traffic_totals(spark, paths.table).collect()}
    all_rows = spark.createDataFrame(first + second + first, schema)
    want = {r.subscriber: (r.up, r.down, r.total) for r in T.traffic_totals(all_rows).collect()}
    assert got == want == {"111": (21, 3, 24), "222": (10, 10, 20)}
    bad = sorted((r.log_file, r.reason) for r in spark.read.parquet(paths.quarantine).collect())
    assert bad == [("a.log", "short"), ("a.log", "short"), ("b.log", "bad_number")]


def test_cells_stream_order_and_redelivery(spark, tmp_path):
    paths = _paths(tmp_path, quarantine=True)
    schema = S.MUTATIONS_SCHEMA
    ts = dt.datetime(2021, 1, 1)
    log = [(1, "put", "A", "info", "class", "c1", ts), (2, "put", "A", "score", "x", "9", ts),
           (3, "delete", "A", None, None, None, ts), (4, "put", "A", "info", "class", "c2", ts),
           (5, "put", "B", "extra", "q", "v", ts), (6, "put", "B", "info", "class", "b", ts)]
    # arrival out of order, with a late redelivery of seq 2 after the delete
    _drop(spark, [log[3], log[5]], schema, paths.source, "p1")
    S.run_until_caught_up(S.start_cells_stream(spark, paths))
    _drop(spark, [log[0], log[2], log[4]], schema, paths.source, "p2")
    _drop(spark, [log[1], log[1]], schema, paths.source, "p3")
    S.run_until_caught_up(S.start_cells_stream(spark, paths))
    got = sorted(tuple(r) for r in S.read_cells(spark, paths.table).collect())
    want = sorted(tuple(r) for r in C.apply_mutations(spark.createDataFrame(log, schema)).collect())
    assert got == want == [("A", "info", "class", "c2", 4), ("B", "info", "class", "b", 6)]
    assert [r.reason for r in spark.read.parquet(paths.quarantine).collect()] == ["undeclared_family"]


def test_hourly_watermark_drops_only_late_lines(spark, tmp_path):
    paths = _paths(tmp_path)
    schema = S.FLOW_LINES_SCHEMA
    hour = 3_600_000
    base = 1_700_000_000_000 - 1_700_000_000_000 % hour
    on_time = [("f", 1, _line("1", "1", "0", str(base))), ("f", 2, _line("1", "2", "0", str(base + 5 * hour)))]
    _drop(spark, on_time, schema, paths.source, "p1")
    S.run_until_caught_up(S.start_traffic_hourly_stream(spark, paths, lateness="1 hour"))
    late = [("g", 1, _line("1", "4", "0", str(base + 10))),                  # far behind: dropped
            ("g", 2, _line("1", "8", "0", str(base + 5 * hour + 10)))]       # current hour: kept
    _drop(spark, late, schema, paths.source, "p2")
    S.run_until_caught_up(S.start_traffic_hourly_stream(spark, paths, lateness="1 hour"))
    got = {r.hour: (r.lines, r.up) for r in S.read_traffic_hourly(spark, paths.table).collect()}
    first = dt.datetime.fromtimestamp(base / 1000, dt.timezone.utc).replace(tzinfo=None)
    assert got == {first: (1, 1), first + dt.timedelta(hours=5): (2, 10)}


def test_word_count_and_movie_streams_match_batch(spark, tmp_path):
    (tmp_path / "w").mkdir()
    (tmp_path / "m").mkdir()
    words = _paths(tmp_path / "w")
    _drop(spark, [("/d/1", "a b a"), ("/d/2", "\ufeffb  c\n")], S.DOC_FILES_SCHEMA, words.source, "p1")
    _drop(spark, [("/d/3", "a")], S.DOC_FILES_SCHEMA, words.source, "p2")
    S.run_until_caught_up(S.start_word_count_stream(spark, words, files_per_batch=1))
    assert {r.word: r.n for r in S.read_word_count(spark, words.table).collect()} == {"a": 3, "b": 2, "c": 1}
    movies = _paths(tmp_path / "m")
    rows = [(1, 10, 4.0, None), (2, 10, None, None), (1, 11, 2.0, None), (1, 10, 4.0, None)]
    _drop(spark, rows[:2], S.RATINGS_SCHEMA, movies.source, "p1")
    _drop(spark, rows[2:], S.RATINGS_SCHEMA, movies.source, "p2")
    S.run_until_caught_up(S.start_movie_ratings_stream(spark, movies, files_per_batch=1))
    got = {r.movieid: (r.ratings, r.avg_rating) for r in S.read_movie_ratings(spark, movies.table).collect()}
    assert got == {10: (3, 4.0), 11: (1, 2.0)}


def _hour(n):
    return 1_699_999_200_000 + n * 3_600_000


def test_hourly_stream_survives_impossible_and_future_times(spark, tmp_path):
    paths = _paths(tmp_path, quarantine=True)
    start = lambda: S.run_until_caught_up(S.start_traffic_hourly_stream(spark, paths, lateness="1 hour"))
    _drop(spark, [("f", 1, _line("1", "1", "0", str(_hour(0)))), ("f", 2, _line("1", "2", "0", "99999999999999999")),
                  ("f", 3, _line("1", "4", "0", "253402300799999"))], S.FLOW_LINES_SCHEMA, paths.source, "p1")
    start()
    _drop(spark, [("g", 1, _line("1", "8", "0", str(_hour(0) + 5))), ("g", 2, _line("1", "16", "0", str(_hour(1))))],
          S.FLOW_LINES_SCHEMA, paths.source, "p2")
    start()
    assert sorted((r.lines, r.up) for r in S.read_traffic_hourly(spark, paths.table).collect()) == [(1, 16), (2, 9)]
    bad = spark.read.parquet(paths.quarantine).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(2, "bad_time"), (3, "bad_time")]
