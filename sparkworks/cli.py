"""Command-line entry for the batch jobs, for ``spark-submit`` or
``python -m sparkworks``.

    python -m sparkworks traffic-totals LOGS_DIR OUT_DIR [--parts 2] [--on-bad drop|fail]
                                        [--quarantine DIR]
    python -m sparkworks word-count DOCS_DIR OUT_DIR
    python -m sparkworks inverted-index SETTINGS_JSON
    python -m sparkworks merge-files DOCS_DIR OUT_DIR [--parts 8]
    python -m sparkworks copy-tree SRC DST [--tasks N] [--ignore-errors]
    python -m sparkworks sync-tree SRC DST [--tasks N] [--ignore-errors]
    python -m sparkworks cells-apply NAMESPACE.TABLE LOG_PARQUET TABLE_DIR [--quarantine DIR]

Output folders must not exist, but merge-files replaces its own.  The session comes from ``spark-submit`` or
is created with the recommended settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sparkworks")
    sub = p.add_subparsers(dest="job", required=True)
    t = sub.add_parser("traffic-totals", help="totals per subscriber from raw log files")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("--parts", type=int, default=2)
    t.add_argument("--on-bad", choices=["drop", "fail"], default="drop")
    t.add_argument("--quarantine", help="new folder for lines that are not counted")
    w = sub.add_parser("word-count", help="count whitespace tokens of every file")
    w.add_argument("input")
    w.add_argument("output")
    i = sub.add_parser("inverted-index", help="inverted index driven by a settings file")
    i.add_argument("settings")
    m = sub.add_parser("merge-files", help="compact small text files into ordered parts")
    m.add_argument("input")
    m.add_argument("output")
    m.add_argument("--parts", type=int, default=8)
    for name, what in (("copy-tree", "copy a tree byte for byte"), ("sync-tree", "copy the new and changed files of a tree")):
        c = sub.add_parser(name, help=what)
        c.add_argument("src")
        c.add_argument("dst")
        c.add_argument("--tasks", type=int)
        c.add_argument("--ignore-errors", action="store_true")
    k = sub.add_parser("cells-apply", help="apply a mutation log to a stored cell table")
    k.add_argument("table", help="NAMESPACE.TABLE")
    k.add_argument("log", help="parquet folder of mutations")
    k.add_argument("location", help="folder of the table when it is created")
    k.add_argument("--quarantine", help="new folder for refused mutations")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        from sparkworks.session import build_session
        spark = build_session(app_name=f"sparkworks-{args.job}")
    if args.job == "traffic-totals":
        from sparkworks.plans.traffic import write_traffic_totals
        from sparkworks.sources.text import scan_text_lines
        lines = scan_text_lines(spark, args.input)
        write_traffic_totals(lines, args.output, parts=args.parts, on_bad=args.on_bad)
        if args.quarantine:
            from pyspark.sql import functions as F
            from sparkworks.plans.traffic import traffic_bad_lines
            from sparkworks.sources.text import write_quarantine
            numbered = lines.select(F.col("file").alias("log_file"), F.lit(None).cast("bigint").alias("line_no"), "line")
            write_quarantine(traffic_bad_lines(numbered), args.quarantine)
    elif args.job == "word-count":
        from sparkworks.plans.text_index import run_word_count_job
        run_word_count_job(spark, args.input, args.output)
    elif args.job == "inverted-index":
        from sparkworks.plans.text_index import run_inverted_index_job
        run_inverted_index_job(spark, args.settings)
    elif args.job == "merge-files":
        from sparkworks.plans.text_index import merge_files
        from sparkworks.plans.transfer import scan_all_files
        merge_files(scan_all_files(spark, args.input), args.output, parts=args.parts)
    elif args.job == "cells-apply":
        from sparkworks.plans.cells import apply_mutation_log
        namespace, name = args.table.split(".", 1)
        table = apply_mutation_log(spark, namespace, name, spark.read.parquet(args.log),
                                   args.location, quarantine=args.quarantine)
        print(f"cells\t{table.count()}")
    elif args.job in ("copy-tree", "sync-tree"):
        from sparkworks.plans.transfer import copy_report_summary, copy_tree, sync_tree
        copy = copy_tree if args.job == "copy-tree" else sync_tree
        report = copy(spark, args.src, args.dst, num_tasks=args.tasks,
                      ignore_errors=args.ignore_errors)
        for row in copy_report_summary(report).orderBy("status").collect():
            print(f"{row.status}\t{row.entries}\t{row.bytes}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
