"""Join and union helpers for DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.session import SLICE_ROWS, TASK_ROWS
from stockwright.sources.scratch import row_count


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if a materialized table exceeds the per-task row limit.

    Spark broadcasts by compressed size, and millions of ids fit into a few megabytes of Parquet.
    Every task would then use a hash table of all of them, roughly eighty times that size. A
    sort-merge join holds only the task's own partition, can spill, and supports skew splitting.
    """
    return (
        table.hint("merge")
        if row_count(table) > TASK_ROWS.get(table.sparkSession)
        else table
    )


def join_skewed_to_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with a potentially skewed join key to an aggregate grouped by that key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and
    an aggregate that is already partitioned by the key would not be shuffled. Wrapping its key in
    `greatest` hides that partitioning from the planner, at no cost if the aggregate is broadcast.
    """
    join_keys = [key] if isinstance(key, str) else key
    return rows.join(
        aggregated.withColumns({c: F.greatest(c, c) for c in join_keys}), join_keys, how
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, size: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to successive aggregates, shuffling `rows` only once.

    On both sides, the `size` column holds the key's row count. Hot keys are salted into buckets of
    bounded size, and their aggregate rows are replicated to each. The partitioned data is cached
    with its lineage, so a lost executor's partitions are recomputed from `rows`.
    """
    spark = rows.sparkSession
    join_keys = [key, "slice"]
    num_buckets = F.ceil(F.col(size) / SLICE_ROWS.get(spark))
    salted = rows.withColumn(
        "slice", F.pmod(F.xxhash64(*rows.columns), num_buckets)
    ).drop(size)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = salted.repartition(num_partitions, *join_keys).persist()

    def join_aggregate(aggregated: DataFrame) -> DataFrame:
        replicated = aggregated.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return partitioned.join(replicated.drop(size), join_keys).drop("slice")

    try:
        # Populate the cache: the planner only knows a cached plan's partitioning after it has run.
        partitioned.count()
        yield join_aggregate
    finally:
        partitioned.unpersist()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_deltas(totals: DataFrame, deltas: DataFrame, key: list[str]) -> DataFrame:
    """For each key in `deltas`, add every non-key column to its current value in `totals`.

    The `before` struct holds the previous values, and is null for new keys.
    """
    measures = [field for field in deltas.schema if field.name not in key]
    before = F.struct(*(field.name for field in measures)).alias("before")
    updated_totals = {
        field.name: (
            F.col(field.name) + F.coalesce(f"before.{field.name}", F.lit(0))
        ).cast(field.dataType)
        for field in measures
    }
    return deltas.join(totals.select(*key, before), key, "left").withColumns(
        updated_totals
    )
