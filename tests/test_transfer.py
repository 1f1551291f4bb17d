import os

import pytest


def _tree(root):
    src = root / "src"
    (src / "sub" / "deep").mkdir(parents=True)
    (src / "empty_dir").mkdir()
    (src / "a.txt").write_bytes(b"new contents")
    (src / "packed.gz").write_bytes(b"not really gzip")
    (src / "sub" / "deep" / "b c+d.bin").write_bytes(bytes(range(256)) * 40)
    (src / "empty.txt").write_bytes(b"")
    (src / "_SUCCESS").write_bytes(b"")
    (src / ".hidden").write_bytes(b"h")
    os.symlink(src / "a.txt", src / "link")
    dst = root / "dst"
    (dst / "src").mkdir(parents=True)
    (dst / "src" / "a.txt").write_bytes(b"old contents")
    (dst / "src" / "extra.txt").write_bytes(b"keep me")
    return str(src), str(dst)


def test_folders_are_taken_apart_once_each(spark):
    from sparkworks.plans.manifest import required_dirs
    plan = spark.createDataFrame([("/to/a/b/1", False), ("/to/a/b/2", False), ("/to/top", False), ("/to/a//c", False), ("/to/e", True), ("/to/x", None)], "dst string, is_dir boolean")
    dirs = required_dirs(plan, "/to")
    assert {tuple(r) for r in dirs.collect()} == {("/to/a", 1), ("/to/a/b", 2), ("/to/a/", 2), ("/to/e", 1)}
    text = dirs._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate") == 2
