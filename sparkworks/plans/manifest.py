"""Jobs over file-tree listings (manifests).

A listing row is ``(path, parent, is_dir, is_link, size, mtime_ms,
listed_at)`` with fully qualified URIs; folders have size 0.  Listings are
messy: folder paths may end in '/', entries may be listed twice, and an entry
may change between two listings.  :func:`current_listing` settles that once:
one row per path (trailing '/' dropped except on a bare root), the latest
listing winning, ties to the larger mtime then the larger size (then, only
to make the choice total, the larger parent text, folder and link flags).  Every other
job here starts from it.

The copy jobs pair a source tree ``S`` with a destination ``D``: copying S to
D rebases from S's parent, so ``S/x`` goes to ``D/<name of S>/x``.

Everything is joins and aggregates on path text; a folder holding a large
share of all files is reduced by partial aggregation inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.paths import (ancestors, folder_of, folders_between,
                                        is_at_or_under, name_of, rebase,
                                        strip_trailing_slash, strip_trailing_slash_text)
from sparkworks.operators import latest_per_key
from sparkworks.sources.tables import read_table

LISTING_COLUMNS = ["path", "parent", "is_dir", "is_link", "size", "mtime_ms"]

# Roots and parameters of the stored example listing.
SOURCE_ROOT = "hdfs://namenode.example.invalid:8020/data/src"
DEST_ROOT = "hdfs://backup.example.invalid:8020/backup"
MATCH_DIR = "hdfs://namenode.example.invalid:8020/data/src/logs"
MATCH_PATTERN = "*-0000*"
STAT_PATHS = ("hdfs://namenode.example.invalid:8020/data/src/logs",
              "hdfs://namenode.example.invalid:8020/data/src/p00",
              "hdfs://backup.example.invalid:8020/backup/src/logs/p00-0000001.log")


def current_listing(listing: DataFrame) -> DataFrame:
    """One current entry per normalised path."""
    normal = listing.select(
        strip_trailing_slash("path").alias("path"),
        strip_trailing_slash("parent").alias("parent"),
        "is_dir", "is_link", "size", "mtime_ms", "listed_at")
    latest = latest_per_key(normal, ["path"],
                            [F.col("listed_at"), F.col("mtime_ms"), F.col("size"),
                             F.col("parent"), F.col("is_dir"), F.col("is_link")])
    return latest.select(*LISTING_COLUMNS)


def current_within(listing: DataFrame, names: Sequence[str]) -> DataFrame:
    """Current entries among the named paths and all that were ever listed
    right below them.

    The names reach the scan, and only the paths found there are settled, so the
    rest of the listing is never shuffled.  An entry that moved to another
    folder since is settled by all its rows and shows its present one.
    """
    forms = [f for n in names for f in (strip_trailing_slash_text(n), strip_trailing_slash_text(n) + "/")]
    touched = (listing.where(F.col("path").isin(*forms) | F.col("parent").isin(*forms))
               .select(strip_trailing_slash("path").alias("_path")).distinct())
    return current_listing(listing.join(touched, strip_trailing_slash("path") == F.col("_path"), "left_semi"))


def _copy_pairs(current: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    src_root = strip_trailing_slash_text(src_root)
    dst_root = strip_trailing_slash_text(dst_root)
    sources = current.where(is_at_or_under("path", src_root) & ~F.col("is_link"))
    return sources.select(F.col("path").alias("src"),
                          rebase("path", src_root, dst_root).alias("dst"),
                          "is_dir", "size", "mtime_ms")


def plan_copy(current: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Every non-link entry at or below ``src_root`` with its destination
    and whether that destination is already a current path.  Unchanged
    files are not skipped; destination-only entries are left out."""
    pairs = _copy_pairs(current, src_root, dst_root)
    existing = current.select(F.col("path").alias("dst"), F.lit(True).alias("_exists"))
    return (pairs.join(existing, "dst", "left")
            .select("src", "dst", "is_dir", "size",
                    F.coalesce(F.col("_exists"), F.lit(False)).alias("dst_exists")))


def required_dirs(plan: DataFrame, dst_root: str) -> DataFrame:
    """Destination folders that must exist before the planned files are
    written: every ancestor of each ``dst`` strictly below ``dst_root``, and
    the ``dst`` of each planned folder.  One row per folder with its depth."""
    dst_root = strip_trailing_slash_text(dst_root)
    # Each folder is taken apart once, not once for every file in it.
    last = plan.select(F.when(F.col("is_dir"), F.col("dst")).otherwise(folder_of("dst")).alias("last")).distinct()
    dirs = (last.where(F.col("last").startswith(dst_root.rstrip("/") + "/"))
            .select(F.explode(folders_between("last", dst_root, F.lit(True))).alias("d")))
    return dirs.select("d.dir", "d.depth").distinct()


def copy_diff(current: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Planned copy against the destination, paired on ``dst``: 'new' (only
    planned), 'extra' (only at the destination), and for pairs 'same' (both
    folders, or equal sizes and a source not newer) or 'changed'."""
    dst_root = strip_trailing_slash_text(dst_root)
    name = strip_trailing_slash_text(src_root).rsplit("/", 1)[-1]
    planned = _copy_pairs(current, src_root, dst_root).select(
        "dst", "src", F.col("is_dir").alias("src_dir"), F.col("size").alias("src_size"),
        F.col("mtime_ms").alias("src_mtime"), F.lit(True).alias("_planned"))
    below = f"{dst_root}/{name}/"
    dest = current.where(F.col("path").startswith(below)).select(
        F.col("path").alias("dst"), F.col("is_dir").alias("dst_dir"),
        F.col("size").alias("dst_size"), F.col("mtime_ms").alias("dst_mtime"),
        F.lit(True).alias("_listed"))
    paired = planned.join(dest, "dst", "full_outer")
    same = ((F.col("src_dir") & F.col("dst_dir"))
            | ((F.col("src_size") == F.col("dst_size")) & (F.col("src_mtime") <= F.col("dst_mtime"))))
    status = (F.when(F.col("_listed").isNull(), F.lit("new"))
              .when(F.col("_planned").isNull(), F.lit("extra"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return paired.select("dst", "src", status.alias("status"), "src_size", "dst_size",
                         "src_dir", "dst_dir", "src_mtime", "dst_mtime")


def stale_backups(current: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Destination files that differ in size from, or are older than, their
    planned source file."""
    diff = copy_diff(current, src_root, dst_root)
    return (diff.where((F.col("status") == F.lit("changed")) & ~F.col("src_dir") & ~F.col("dst_dir"))
            .select("dst", "src",
                    (F.col("src_size") - F.col("dst_size")).alias("size_gap"),
                    (F.col("src_mtime") - F.col("dst_mtime")).alias("age_ms")))


def manifest_match(current: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Children of ``folder`` whose full path contains ``pattern`` with its
    stars removed (a substring test, not a glob)."""
    marker = pattern.replace("*", "")
    folder = strip_trailing_slash_text(folder)
    return current.where((F.col("parent") == F.lit(folder)) & F.col("path").contains(marker)).select("path")


def manifest_exclude(current: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Children of ``folder`` whose full path does not contain the marker;
    with :func:`manifest_match` it partitions the folder's children."""
    marker = pattern.replace("*", "")
    folder = strip_trailing_slash_text(folder)
    return current.where((F.col("parent") == F.lit(folder)) & ~F.col("path").contains(marker)).select("path")


def manifest_siblings(current: DataFrame, path: str) -> DataFrame:
    """Entries sharing ``path``'s parent, ``path`` itself excluded; a path
    given with a trailing '/' names a folder's inside and has none."""
    if path.endswith("/") and strip_trailing_slash_text(path) != path:
        return current.where(F.lit(False)).select("path")
    parent = path.rsplit("/", 1)[0]
    return current.where((F.col("parent") == F.lit(parent)) & (F.col("path") != F.lit(path))).select("path")


def folder_sizes(current: DataFrame) -> DataFrame:
    """Total bytes and count of the direct children of every parent."""
    size = F.when(F.col("is_dir"), F.lit(0)).otherwise(F.col("size"))
    return current.groupBy(F.col("parent").alias("dir")).agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("children"))


def tree_sizes(current: DataFrame) -> DataFrame:
    """Files and bytes below every current folder, at any depth.

    Each non-folder entry is expanded to its ancestor prefixes and summed per
    prefix (partial aggregation per task), then matched to the folder
    entries; empty folders give zeros.
    """
    files = current.where(~F.col("is_dir"))
    per_prefix = (files.select(F.explode(ancestors("path")).alias("dir"), "size")
                  .groupBy("dir").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")))
    folders = current.where(F.col("is_dir")).select(F.col("path").alias("dir"))
    return (folders.join(per_prefix, "dir", "left")
            .select("dir", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))


def file_stats(current: DataFrame, paths: DataFrame) -> DataFrame:
    """Size and mtime of each named file, or of each direct child of each
    named folder; once per resulting path.  ``paths`` has a ``path`` column."""
    named = paths.select(strip_trailing_slash("path").alias("path")).distinct()
    hits = current.join(named, "path", "left_semi")
    files = hits.where(~F.col("is_dir"))
    folders = hits.where(F.col("is_dir")).select(F.col("path").alias("parent"))
    children = current.join(folders, "parent", "left_semi")
    return (files.unionByName(children).select("path", "size", "mtime_ms")
            .dropDuplicates(["path"]))


def largest_file_per_folder(current: DataFrame) -> DataFrame:
    """Largest non-folder child size per parent."""
    return (current.where(~F.col("is_dir")).groupBy(F.col("parent").alias("dir"))
            .agg(F.max("size").alias("max_size")))


def path_parts(current: DataFrame, src_root: str) -> DataFrame:
    """Folder and name of every current path, and whether it lies at or
    under ``src_root``."""
    src_root = strip_trailing_slash_text(src_root)
    return current.select("path", folder_of("path").alias("folder"), name_of("path").alias("name"),
                          is_at_or_under("path", src_root).alias("under_source"))


# ---------------------------------------------------------------------------
# Runners over a folder of stored tables: (spark, base_dir) -> DataFrame.

def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_listing(read_table(spark, base_dir, "fs_listing"))


def _within(spark: SparkSession, base_dir: str, names: Sequence[str]) -> DataFrame:
    return current_within(read_table(spark, base_dir, "fs_listing"), names)


def run_listing_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current(spark, base_dir)


def run_plan_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_copy(_current(spark, base_dir), SOURCE_ROOT, DEST_ROOT)


def run_required_dirs(spark: SparkSession, base_dir: str) -> DataFrame:
    return required_dirs(run_plan_copy(spark, base_dir), DEST_ROOT)


def run_copy_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return copy_diff(_current(spark, base_dir), SOURCE_ROOT, DEST_ROOT).select(
        "dst", "src", "status", "src_size", "dst_size")


def run_stale_backups(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_backups(_current(spark, base_dir), SOURCE_ROOT, DEST_ROOT)


def run_manifest_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest_match(_within(spark, base_dir, [MATCH_DIR]), MATCH_DIR, MATCH_PATTERN)


def run_manifest_exclude(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest_exclude(_within(spark, base_dir, [MATCH_DIR]), MATCH_DIR, MATCH_PATTERN)


def run_folder_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return folder_sizes(_current(spark, base_dir))


def run_tree_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tree_sizes(_current(spark, base_dir))


def run_file_stats(spark: SparkSession, base_dir: str, paths: Sequence[str] = STAT_PATHS) -> DataFrame:
    named = spark.createDataFrame([(p,) for p in paths], "path string")
    return file_stats(_within(spark, base_dir, paths), named)


def run_largest_file_per_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_file_per_folder(_current(spark, base_dir))


def run_path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return path_parts(_current(spark, base_dir), SOURCE_ROOT)


# ---------------------------------------------------------------------------
# Single path and join operators over the stored listing.

def run_join_full_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source and destination entries paired on the destination path,
    unmatched rows of both kept."""
    return run_copy_diff(spark, base_dir)


def run_max_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_largest_file_per_folder(spark, base_dir)


def folder_first_entry(current: DataFrame) -> DataFrame:
    """Time of each folder's first entry in name order: (dir, path, mtime_ms).
    The folder is the text before a path's last '/', listed or not."""
    entries = current.where(F.col("path").contains("/") & ~F.col("path").endswith("/"))
    return (entries.groupBy(folder_of("path").alias("dir"))
            .agg(F.min("path").alias("path"), F.min_by("mtime_ms", "path").alias("mtime_ms")))


def run_folder_first_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    return folder_first_entry(current_listing(read_table(spark, base_dir, "fs_listing")))


def run_path_qualify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheme-less forms of every path qualified again against a default
    file system and working folder."""
    from sparkworks.functions.paths import qualify
    cur = _current(spark, base_dir)
    bare = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    return cur.select("path", qualify(bare, "hdfs://namenode.example.invalid:8020", "/user/jobs")
                      .alias("qualified"))


def run_path_rebase(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_plan_copy(spark, base_dir).select("src", "dst")


def run_path_is_under(spark: SparkSession, base_dir: str) -> DataFrame:
    from sparkworks.functions.paths import uri_is_under
    return _current(spark, base_dir).select("path", uri_is_under("path", SOURCE_ROOT).alias("under_source"))
