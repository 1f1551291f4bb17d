import os

from sparkworks.cli import main
from tests.compare import text_parts


def _lines(folder):
    return sorted(ln for p in text_parts(str(folder)) for ln in open(p, encoding="utf-8").read().splitlines())


def test_traffic_totals_from_raw_files(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    row = "\t".join(["1363157985066 ", "{}", "ap", "ip", "", "", "1", "1", "{}", "{}", "200"])
    (logs / "a.dat").write_bytes(("\ufeff" + row.format("111", 10, 20) + "\r\n"
                                  + row.format("111", 1, 2) + "\r\n\r\nshort\r\n").encode("utf-8"))
    (logs / "b.dat").write_text(row.format("222", 5, 5))
    out = tmp_path / "out"
    bad = tmp_path / "bad"
    assert main(["traffic-totals", str(logs), str(out), "--quarantine", str(bad)], spark=spark) == 0
    assert _lines(out) == ["111\t11 22 33", "222\t5 5 10"]
    assert sorted(r.reason for r in spark.read.parquet(str(bad)).collect()) == ["blank", "short"]


def test_word_count_merge_and_copy(spark, tmp_path, capsys):
    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "a.txt").write_text("x y\nx\n")
    (docs / "_b").write_text("y")
    main(["word-count", str(docs), str(tmp_path / "wc")], spark=spark)
    assert _lines(tmp_path / "wc") == ["x\t2", "y\t2"]
    main(["merge-files", str(docs), str(tmp_path / "merged"), "--parts", "2"], spark=spark)
    assert _lines(tmp_path / "merged") == ["x", "x y", "y"]
    main(["copy-tree", str(docs), str(tmp_path / "copy")], spark=spark)
    assert open(os.path.join(tmp_path, "copy", "docs", "_b")).read() == "y"
    assert "copied\t2\t" in capsys.readouterr().out


def test_cells_apply(spark, tmp_path, capsys):
    log = spark.createDataFrame(
        [(1, "put", "A", "info", "class", "c"), (2, "put", "A", "extra", "x", "y"),
         (3, "put", "B", "score", "understanding", "7"), (4, "delete", "B", None, None, None)],
        "seq bigint, op string, row_key string, family string, qualifier string, value string")
    log.write.parquet(str(tmp_path / "log"))
    main(["cells-apply", "cli_ns.cells", str(tmp_path / "log"), str(tmp_path / "table"),
          "--quarantine", str(tmp_path / "refused")], spark=spark)
    assert "cells\t1" in capsys.readouterr().out
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "refused")).collect()] == ["undeclared_family"]
    spark.sql("DROP TABLE cli_ns.cells")
