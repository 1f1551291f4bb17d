"""A sparse keyed cell table maintained with bulk operations.

A cell is ``(row_key, family, qualifier) -> value``.  Families are declared
when the table is created; qualifiers are free per row.  Changes arrive as a
mutation log ``(seq, op, row_key, family, qualifier, value, ts)``: ``put``
sets one cell, ``delete`` removes every cell of its row.  ``seq`` orders the
log (larger is later); ``ts`` is the client's clock and is not trusted.
Rows sharing a seq are redeliveries of one mutation.

The state after any set of mutations needs no sort and no per-row replay:

* each cell's value is the one of its last valid put (``max_by`` over seq);
* each row's last valid delete is a tombstone (``max`` over seq);
* a cell survives when its last put is later than its row's tombstone.

Both are aggregates with map-side partial results (``max_by`` over a string
value is sort-based, which spills instead of failing), so a row key that
receives a large share of the log is reduced inside each task.  After the
reduction the tombstone join has one row per row key on the right side and
one per cell on the left.  Max-based merging is commutative and idempotent:
applying the log twice, in any order, or on top of an earlier state gives the
same answer, which is what makes redeliveries and streaming replays safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.text import strict_long
from sparkworks.sources.catalog import ensure_database, sql_text
from sparkworks.sources.tables import read_table
from sparkworks.session import work_dir

# Families declared for the student table: personal info and scores.
DECLARED_FAMILIES = ("info", "score")

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "seq"]
STATE_SCHEMA = "op STRING, row_key STRING, family STRING, qualifier STRING, value STRING, seq BIGINT"


def rejection_reason(families: Sequence[str] = DECLARED_FAMILIES) -> Column:
    """Why a mutation is refused (null when it is valid); the first reason
    that holds: bad_op, no_row_key, undeclared_family, no_qualifier,
    no_value."""
    op = F.col("op")
    put = op == F.lit("put")
    return (F.when(op.isNull() | ~op.isin("put", "delete"), F.lit("bad_op"))
            .when(F.col("row_key").isNull(), F.lit("no_row_key"))
            .when(put & (F.col("family").isNull() | ~F.col("family").isin(*families)),
                  F.lit("undeclared_family"))
            .when(put & F.col("qualifier").isNull(), F.lit("no_qualifier"))
            .when(put & F.col("value").isNull(), F.lit("no_value")))


def rejected_mutations(mutations: DataFrame,
                       families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """One row per distinct seq that the table refuses, with the reason."""
    refused = mutations.withColumn("reason", rejection_reason(families)).where(
        F.col("reason").isNotNull())
    return (refused.select("seq", "op", "row_key", "family", "qualifier", "reason")
            .dropDuplicates(["seq"]))


def valid_mutations(mutations: DataFrame,
                    families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    return mutations.where(rejection_reason(families).isNull())


def latest_puts(mutations: DataFrame) -> DataFrame:
    """Last put per cell: (row_key, family, qualifier, value, seq)."""
    return (mutations.where(F.col("op") == F.lit("put"))
            .groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def tombstones(mutations: DataFrame) -> DataFrame:
    """Last delete per row: (row_key, deleted_seq)."""
    return (mutations.where(F.col("op") == F.lit("delete"))
            .groupBy("row_key").agg(F.max("seq").alias("deleted_seq")))


def resolve_cells(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Cells whose last put is later than their row's last delete."""
    return (puts.join(deletes, "row_key", "left")
            .where(F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq")))
            .select(*CELL_COLUMNS))


def _on_top_of(base: DataFrame | None, mutations: DataFrame, families: Sequence[str]) -> DataFrame:
    log = valid_mutations(mutations, families).select("op", *CELL_COLUMNS)
    return log if base is None else log.unionByName(base.select("op", *CELL_COLUMNS))


def apply_mutations(mutations: DataFrame, base: DataFrame | None = None,
                    families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """Current cells after applying the valid ``mutations`` in seq order on
    top of ``base`` (an earlier :func:`merge_mutations`, or empty)."""
    log = _on_top_of(base, mutations, families)
    return resolve_cells(latest_puts(log), tombstones(log))


def merge_mutations(mutations: DataFrame, base: DataFrame | None = None,
                    families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """The state to store between batches: every current cell (op 'put') and
    every row's last delete (op 'delete').

    The deletes stay because an older put can be redelivered in a later batch;
    without them it would bring the row back.
    """
    log = _on_top_of(base, mutations, families)
    deletes = tombstones(log)
    cells = resolve_cells(latest_puts(log), deletes).select(F.lit("put").alias("op"), *CELL_COLUMNS)
    nothing = F.lit(None).cast("string")
    return cells.unionByName(deletes.select(
        F.lit("delete").alias("op"), "row_key", nothing.alias("family"), nothing.alias("qualifier"),
        nothing.alias("value"), F.col("deleted_seq").alias("seq")))


def stored_cells(state: DataFrame) -> DataFrame:
    """Current cells of a stored state."""
    return state.where(F.col("op") == F.lit("put")).select(*CELL_COLUMNS)


def cells_of_keys(mutations: DataFrame, keys: Sequence[str],
                  families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """Current cells of a few row keys, straight from the log: the keys are
    filtered at the scan, so only their mutations are aggregated."""
    wanted = mutations.where(F.col("row_key").isin(*keys))
    return apply_mutations(wanted, families=families).select("row_key", "family", "qualifier", "value")


def cell_history(mutations: DataFrame, families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """One row per valid put with the seq that ended it: the next put on the
    same cell or the next delete of its row, null while it stands."""
    log = valid_mutations(mutations, families).select("op", *CELL_COLUMNS).dropDuplicates(["seq"])
    next_delete = F.min(F.when(F.col("op") == F.lit("delete"), F.col("seq"))).over(
        Window.partitionBy("row_key").orderBy(F.col("seq").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_put = F.lead("seq").over(Window.partitionBy("row_key", "family", "qualifier").orderBy("seq"))
    return (log.withColumn("_deleted", next_delete)
            .where(F.col("op") == F.lit("put"))
            .select("seq", "row_key", "family", "qualifier", "value",
                    F.least(next_put, F.col("_deleted")).alias("end_seq")))


def class_scores(cells: DataFrame) -> DataFrame:
    """Students and mean scores per class.  A student is a row with any cell;
    values that are not integers count as missing."""
    def number(family: str, qualifier: str) -> Column:
        named = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
        return F.max(F.when(named, strict_long("value")))

    students = cells.groupBy("row_key").agg(
        number("info", "class").alias("class"),
        number("score", "understanding").alias("understanding"),
        number("score", "programming").alias("programming"))
    return students.groupBy("class").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("understanding").alias("avg_understanding"),
        F.avg("programming").alias("avg_programming"))


def snapshot_as_of(mutations: DataFrame, before_seq: int,
                   families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """State after the mutations with ``seq < before_seq`` (the filter
    reaches the parquet scan)."""
    return apply_mutations(mutations.where(F.col("seq") < F.lit(before_seq)), families=families)


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Every cell of the requested row keys (column ``row_key``); a missing
    key gives none and a repeated key gives its cells once."""
    return (cells.join(keys.select("row_key"), "row_key", "left_semi")
            .select("row_key", "family", "qualifier", "value"))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """The table without the given rows (all their families)."""
    return cells.join(keys.select("row_key"), "row_key", "left_anti")


def row_view(cells: DataFrame) -> DataFrame:
    """Each row as a map of family to a map of qualifier to value."""
    per_family = cells.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q"))
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("cells"))


def family_counts(cells: DataFrame) -> DataFrame:
    """Current cells and rows per (family, qualifier).  A row holds a
    qualifier at most once, so the two counts are the same aggregate."""
    return (cells.groupBy("family", "qualifier").agg(F.count(F.lit(1)).alias("cells"))
            .withColumn("rows", F.col("cells")))


# ---------------------------------------------------------------------------
# Catalog lifecycle of a stored cell table.

def _ident(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def create_cell_table(spark: SparkSession, namespace: str, name: str, location: str,
                      families: Sequence[str] = DECLARED_FAMILIES,
                      namespace_location: str | None = None) -> None:
    """Create the namespace if missing and the table with its declared
    families; an existing table is left alone."""
    ensure_database(spark, namespace, namespace_location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(namespace, name)} ({STATE_SCHEMA}) "
              f"USING parquet LOCATION {sql_text(location)} "
              f"TBLPROPERTIES ('cell.families' = {sql_text(','.join(families))})")


def table_families(spark: SparkSession, namespace: str, name: str) -> tuple[str, ...]:
    props = {r.key: r.value for r in
             spark.sql(f"SHOW TBLPROPERTIES {_ident(namespace, name)}").collect()}
    return tuple(f for f in props.get("cell.families", "").split(",") if f)


def write_cell_state(spark: SparkSession, namespace: str, name: str,
                     mutations: DataFrame, location: str | None = None) -> DataFrame:
    """Apply ``mutations`` to the stored table, make the result its new state
    and return the current cells.

    The new state is written to a new folder (``location``, or a fresh one
    below the checkpoint root) and the table is pointed at it.  Nothing is
    overwritten or deleted: readers see either the old or the new state, and
    earlier states stay readable at their folders.
    """
    ident = _ident(namespace, name)
    families = table_families(spark, namespace, name)
    state = merge_mutations(mutations, base=spark.table(ident), families=families)
    target = location or work_dir(spark, "cell-state")
    state.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_text(target)}")
    spark.catalog.refreshTable(f"{namespace}.{name}")
    return stored_cells(spark.table(ident))


def apply_mutation_log(spark: SparkSession, namespace: str, name: str, mutations: DataFrame,
                       table_location: str, state_location: str | None = None,
                       quarantine: str | None = None,
                       families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """The whole bulk-update job: create the namespace and table if missing,
    write refused mutations to ``quarantine`` (a new folder), apply the
    rest in seq order (redeliveries once) and make the result the table's
    new state.  Returns the current cells."""
    create_cell_table(spark, namespace, name, table_location, families)
    declared = table_families(spark, namespace, name)
    if quarantine:
        rejected_mutations(mutations, declared).write.mode("errorifexists").parquet(quarantine)
    return write_cell_state(spark, namespace, name, mutations, location=state_location)


def drop_cell_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Drop the table if it exists; the namespace stays."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(namespace, name)}")


# ---------------------------------------------------------------------------
# Runners over a folder of stored tables: (spark, base_dir) -> DataFrame.

# Row keys asked for by the bulk-get query.
REQUESTED_KEYS = ("student_00_000001", "student_00_000002", "student_99_999999")
# Log position of the snapshot query.
SNAPSHOT_BEFORE_SEQ = 162509760000000000


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_mutations")


def run_cells_apply_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_mutations(_log(spark, base_dir))


def run_cells_get_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cells_of_keys(_log(spark, base_dir), REQUESTED_KEYS)


def run_cells_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_history(_log(spark, base_dir))


def run_class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_scores(apply_mutations(_log(spark, base_dir)))


def run_cells_row_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_view(apply_mutations(_log(spark, base_dir)))


def run_cells_snapshot_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_as_of(_log(spark, base_dir), SNAPSHOT_BEFORE_SEQ)


def run_cells_rejected_mutations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_mutations(_log(spark, base_dir))


def run_cells_family_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return family_counts(apply_mutations(_log(spark, base_dir)))


def run_cells_table_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the table (twice: the second call changes nothing), load the
    whole mutation log into it, drop it (twice) and return the state files
    it left behind, which an external table keeps."""
    namespace, name = "school", "students"
    location = work_dir(spark, "cell-table")
    state_location = work_dir(spark, "cell-state")
    home = work_dir(spark, "school-namespace")
    drop_cell_table(spark, namespace, name)
    create_cell_table(spark, namespace, name, location, namespace_location=home)
    create_cell_table(spark, namespace, name, location, namespace_location=home)
    write_cell_state(spark, namespace, name, _log(spark, base_dir), location=state_location)
    drop_cell_table(spark, namespace, name)
    drop_cell_table(spark, namespace, name)
    return stored_cells(spark.read.schema(STATE_SCHEMA).parquet(state_location))


def run_cells_get(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk get from a whole table, the keys being a table of their own."""
    keys = spark.createDataFrame([(k,) for k in REQUESTED_KEYS], "row_key string")
    return get_rows(apply_mutations(_log(spark, base_dir)), keys)


def run_cells_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current table without the requested rows."""
    keys = spark.createDataFrame([(k,) for k in REQUESTED_KEYS], "row_key string")
    return delete_rows(apply_mutations(_log(spark, base_dir)), keys)
