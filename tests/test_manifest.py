import pytest

from sparkworks.plans import manifest as M
from sparkworks.plans import manifest_sql as S
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("listing_current", M.run_listing_current, S.LISTING_CURRENT_SQL),
    ("plan_copy", M.run_plan_copy, S.PLAN_COPY_SQL),
    ("required_dirs", M.run_required_dirs, S.REQUIRED_DIRS_SQL),
    ("copy_diff", M.run_copy_diff, S.COPY_DIFF_SQL),
    ("stale_backups", M.run_stale_backups, S.STALE_BACKUPS_SQL),
    ("manifest_match", M.run_manifest_match, S.MANIFEST_MATCH_SQL),
    ("manifest_exclude", M.run_manifest_exclude, S.MANIFEST_EXCLUDE_SQL),
    ("folder_sizes", M.run_folder_sizes, S.FOLDER_SIZES_SQL),
    ("tree_sizes", M.run_tree_sizes, S.TREE_SIZES_SQL),
    ("file_stats", M.run_file_stats, S.FILE_STATS_SQL),
    ("largest_file_per_folder", M.run_largest_file_per_folder, S.LARGEST_FILE_PER_FOLDER_SQL),
    ("path_parts", M.run_path_parts, S.PATH_PARTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


LISTING = "path string, parent string, is_dir boolean, is_link boolean, size bigint, mtime_ms bigint, listed_at timestamp"


def test_small_tree(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    rows = [
        ("/a/src", "/a", True, False, 0, 1, t0),
        ("/a/src/x.txt", "/a/src", False, False, 5, 10, t0),
        ("/a/src/x.txt", "/a/src", False, False, 7, 20, t1),       # changed later: 7 wins
        ("/a/src/sub/", "/a/src", True, False, 0, 1, t0),          # trailing slash
        ("/a/src/sub/deep/b c+d.bin", "/a/src/sub/deep", False, False, 3, 1, t0),
        ("/a/src/link", "/a/src", False, True, 64, 1, t0),
        ("/b/src/x.txt", "/b/src", False, False, 7, 30, t0),
        ("/b/src/extra.old", "/b/src", False, False, 1, 1, t0),
    ]
    cur = M.current_listing(spark.createDataFrame(rows, LISTING))
    assert cur.count() == 7
    plan = {r.src: (r.dst, r.dst_exists) for r in M.plan_copy(cur, "/a/src", "/b").collect()}
    assert plan == {"/a/src": ("/b/src", False), "/a/src/x.txt": ("/b/src/x.txt", True),
                    "/a/src/sub": ("/b/src/sub", False),
                    "/a/src/sub/deep/b c+d.bin": ("/b/src/sub/deep/b c+d.bin", False)}
    dirs = sorted((r.dir, r.depth) for r in M.required_dirs(M.plan_copy(cur, "/a/src", "/b"), "/b").collect())
    assert dirs == [("/b/src", 1), ("/b/src/sub", 2), ("/b/src/sub/deep", 3)]
    diff = {r.dst: r.status for r in M.copy_diff(cur, "/a/src", "/b").collect()}
    assert diff["/b/src/x.txt"] == "same" and diff["/b/src/extra.old"] == "extra"
    assert diff["/b/src/sub"] == "new"
    sizes = {r.dir: (r.files, r.bytes) for r in M.tree_sizes(cur).collect()}
    assert sizes["/a/src"] == (3, 7 + 3 + 64) and sizes["/a/src/sub"] == (1, 3)


def test_siblings_and_patterns(spark):
    import datetime as dt
    t0 = dt.datetime(2022, 1, 1)
    rows = [(f"/d/{n}", "/d", False, False, 1, 1, t0) for n in ["a-0000", "b-0001", "c-0000x"]]
    cur = M.current_listing(spark.createDataFrame(rows, LISTING))
    match = {r.path for r in M.manifest_match(cur, "/d", "*-0000*").collect()}
    rest = {r.path for r in M.manifest_exclude(cur, "/d/", "*-0000*").collect()}
    assert match == {"/d/a-0000", "/d/c-0000x"} and rest == {"/d/b-0001"}
    assert {r.path for r in M.manifest_siblings(cur, "/d/a-0000").collect()} == {"/d/b-0001", "/d/c-0000x"}
    assert M.manifest_siblings(cur, "/d/").count() == 0


def test_folder_queries_settle_only_what_was_listed_there(spark):
    import datetime as dt
    from sparkworks.plans import manifest as M
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [("h://x/a", "h://x", True, 1), ("h://x/a/1", "h://x/a", False, 1), ("h://x/a/2/", "h://x/a/", True, 1),
            ("h://x/a/3", "h://x/a", False, 1), ("h://x/a/3", "h://x/b", False, 2),        # left the folder
            ("h://x/a/4", "h://x/b", False, 1), ("h://x/a/4", "h://x/a", False, 2), ("h://x/b/9", "h://x/b", False, 1)]
    listing = spark.createDataFrame([(p, q, d, False, 5, 6, day(t)) for p, q, d, t in rows],
                                    "path string, parent string, is_dir boolean, is_link boolean, size long, mtime_ms long, listed_at timestamp")
    few = M.current_within(listing, ["h://x/a/"])
    assert sorted(r.path for r in few.collect()) == ["h://x/a", "h://x/a/1", "h://x/a/2", "h://x/a/3", "h://x/a/4"]
    for job in (lambda c: M.manifest_match(c, "h://x/a", "*a/*"), lambda c: M.manifest_exclude(c, "h://x/a", "*3*"),
                lambda c: M.file_stats(c, spark.createDataFrame([("h://x/a",)], "path string")).select("path")):
        assert sorted(job(few).collect()) == sorted(job(M.current_listing(listing)).collect())
    assert sorted(r.path for r in M.manifest_match(few, "h://x/a", "*a/*").collect()) == ["h://x/a/1", "h://x/a/2", "h://x/a/4"]


def test_relative_uris_are_refused(spark):
    import pytest
    from sparkworks.functions.paths import uri_is_under
    under = lambda *uris: [r.u for r in spark.createDataFrame([(u,) for u in uris], "p string").select(
        uri_is_under("p", "h://x/a/").alias("u")).collect()]
    assert under("h://x/a", "h://x/a/b", "h://x/ab", None) == [True, True, False, None]
    with pytest.raises(ValueError):
        uri_is_under("p", "a/b")
    for relative in ("a/b", "/a/b", "h:a"):
        with pytest.raises(Exception, match="not an absolute URI"):
            under(relative)
