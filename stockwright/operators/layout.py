"""Partition and sort rows before writing, to enable partition pruning and data skipping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stockwright.functions.times import on_days, utc_month
from stockwright.session import TASK_ROWS

# Partition column for time-partitioned tables.
MONTH = "month"

_ROWS_PER_FILE = 5_000_000
# Fewer rows than this do not justify a separate task, even if a core is idle.
_SMALL_TABLE_ROWS = 50_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to process `rows` rows with bounded memory per task.

    Spark sizes tasks by compressed bytes, but a few id columns are about 20x larger in a hash table.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _SMALL_TABLE_ROWS)
    return max(-(-rows // TASK_ROWS.get(spark)), parallelism, 1)


def clustered(table: DataFrame, column: str, row_id: str) -> DataFrame:
    """Range-partition a materialized table evenly by `column` and sort within partitions.

    Every file, and every row group in it, then covers a narrow range, which Parquet records as
    min/max statistics. `row_id` spreads a hot key over as many files as it needs.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    file_count = max(parallelism, table.count() // _ROWS_PER_FILE)
    return table.repartitionByRange(file_count, column, row_id).sortWithinPartitions(
        column, row_id
    )


def repartition_by_range(
    rows: DataFrame, tasks: int | None, *columns: str
) -> DataFrame:
    """Range-partition by `columns` into `tasks` partitions, or let Spark choose the number."""
    return (
        rows.repartitionByRange(tasks, *columns)
        if tasks
        else rows.repartitionByRange(*columns)
    )


def by_month(
    rows: DataFrame, column: str, tie_breaker: str, tasks: int | None = None
) -> DataFrame:
    """Range-partition and sort by a date or timestamp, adding the `MONTH` partition column."""
    return with_month_partition(
        repartition_by_range(rows, tasks, column, tie_breaker), column, tie_breaker
    )


def with_month_partition(rows: DataFrame, column: str, tie_breaker: str) -> DataFrame:
    """Add `MONTH` and sort as `by_month` does, for rows that are already range-partitioned."""
    month = F.trunc(column, "month") if _is_date(rows, column) else utc_month(column)
    return rows.withColumn(MONTH, month).sortWithinPartitions(
        MONTH, column, tie_breaker
    )


def filter_date_range(
    table: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter a `by_month` table to an inclusive UTC date range, pruning partitions and row groups."""
    partition_filter = F.col(MONTH).between(start_date.replace(day=1), end_date)
    is_date = _is_date(table, column)
    date_filter = (
        F.col(column).between(start_date, end_date)
        if is_date
        else on_days(column, start_date, end_date)
    )
    return table.where(partition_filter & date_filter).drop(MONTH)


def _is_date(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, DateType)
