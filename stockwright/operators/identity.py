"""Generate sequential surrogate keys, starting after the maximum existing id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import union_by_name
from stockwright.operators.ordered import with_window_columns, running_sum
from stockwright.sources.store import recorded_last_id


def get_max_ids(*tables: DataFrame, default: int | None = 0) -> list[int]:
    """Return the maximum of each table's first column, or `default` for an empty table.

    Tables with no maximum recorded in the store are scanned together in a single job.
    """
    max_ids = [recorded_last_id(table) for table in tables]
    scans = [
        table.agg(F.lit(index).alias("index"), F.max(table.columns[0]).alias("last_id"))
        for index, table in enumerate(tables)
        if max_ids[index] is None
    ]
    for index, max_id in union_by_name(scans).collect() if scans else []:
        max_ids[index] = default if max_id is None else max_id
    return max_ids


def with_new_ids(
    df: DataFrame,
    id_column: str,
    max_id: int,
    order_by: Sequence[Column | str],
    condition: Column,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Assign ids after `max_id` to rows matching `condition`, by `order_by`; others get null."""
    counted = with_window_columns(
        df,
        [],
        order_by,
        no_larger_than=no_larger_than,
        _count=running_sum(condition.cast("int")),
    )
    return counted.withColumn(
        id_column, F.when(condition, F.col("_count") + max_id)
    ).drop("_count")
