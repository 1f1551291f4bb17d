"""Staff-table queries: a strict salary band, a set difference of job
titles, and dense generated ids.

Tables: ``staff`` (name, sal, job, deptno) and ``contractors`` (job, sal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import except_distinct
from sparkworks.sources.tables import read_table


def salary_band_names(staff: DataFrame, low: float = 1000, high: float = 2000) -> DataFrame:
    """Names of staff paid strictly between ``low`` and ``high`` (bounds and
    null salaries excluded, repeated rows kept).  Catalyst folds the nested
    filters of the original query into one predicate pushed to the scan."""
    return staff.where((F.col("sal") > F.lit(low)) & (F.col("sal") < F.lit(high))).select("name")


def jobs_except(staff: DataFrame, contractors: DataFrame, deptno: int = 10,
                staff_over: float = 1000, contractor_over: float = 2000) -> DataFrame:
    """Distinct jobs paid over ``staff_over`` in one department, minus jobs
    paid over ``contractor_over`` among contractors (SQL ``EXCEPT``: nulls
    compare equal, exact text)."""
    left = (staff.where((F.col("sal") > F.lit(staff_over)) & (F.col("deptno") == F.lit(deptno)))
            .select("job"))
    right = contractors.where(F.col("sal") > F.lit(contractor_over)).select("job")
    return except_distinct(left, right)


def generated_ids(spark: SparkSession, n: int, prefix: str = "n-") -> DataFrame:
    """Ids 0..n-1 generated in parallel, each with a prefixed name and the id
    as a double."""
    ids = spark.range(n)
    return ids.select("id", F.concat(F.lit(prefix), F.col("id").cast("string")).alias("name"),
                      (F.col("id") * F.lit(1.0)).cast("double").alias("id2"))


def run_salary_band_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_band_names(read_table(spark, base_dir, "staff"))


def run_jobs_except(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs_except(read_table(spark, base_dir, "staff"),
                       read_table(spark, base_dir, "contractors"))


def run_generated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many ids as staff has rows (only the row count is read)."""
    return generated_ids(spark, read_table(spark, base_dir, "staff").count())


def run_filter_nested_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict range through a derived table and an always-true conjunct;
    Catalyst folds it to one pushed filter."""
    staff = read_table(spark, base_dir, "staff")
    inner = staff.where((F.col("sal") > F.lit(1000)) & F.lit(True)).select("name", "sal")
    return inner.where(F.col("sal") < F.lit(2000)).select("name")


def run_except_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_jobs_except(spark, base_dir)


def run_range_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids 0..n-1 for n = staff rows."""
    return spark.range(read_table(spark, base_dir, "staff").count())


def run_arithmetic_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer addition, multiplication and a cast to double on every id."""
    ids = run_range_source(spark, base_dir)
    return ids.select("id", (F.col("id") + F.lit(1)).alias("next_id"),
                      (F.col("id") * F.lit(3)).alias("tripled"),
                      F.col("id").cast("double").alias("id2"))


def run_concat_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A string joined with a number, '<name>/<deptno>'; a null counts as empty."""
    staff = read_table(spark, base_dir, "staff")
    return staff.select(F.concat(F.coalesce("name", F.lit("")), F.lit("/"),
                                 F.coalesce(F.col("deptno").cast("string"), F.lit(""))).alias("label"))
