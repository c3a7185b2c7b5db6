"""Skew-tolerant window functions that stay parallel when one group holds a large share of the rows.

A regular window sends a whole group to one task. `with_window_columns` splits each skewed group
into slices of consecutive rows, evaluates the window per slice, and adjusts each slice with a
one-row summary of the others. The result matches a regular window for any slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockwright.session import SLICE_ROWS
from stockwright.sources.scratch import materialize, row_count

# Slices grow beyond their configured size to stay within this count. This bounds the list of
# skewed groups and the slice summaries regardless of input size, so both can be broadcast.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 32

Order = Sequence[Column | str]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so it can be evaluated across slices."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within each group, as a bigint."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        lambda sort_key: F.count("*"),
        _sum_preceding_slices,
        _add_carry,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of `value`, including the current row. Nulls count as 0."""
    amount = F.coalesce(value, F.lit(0))
    return SlicedWindowFunction(
        lambda window: F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(amount),
        _sum_preceding_slices,
        _add_carry,
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of `value` over the row's entire group."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*unbounded)),
        lambda sort_key: F.sum(value),
        lambda summary, slices: F.sum(summary).over(slices.rowsBetween(*unbounded)),
        lambda own, carried: F.coalesce(carried, own),
    )


def _offset_function(
    column: str, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = F.struct(F.col(column).alias("value"))
    return SlicedWindowFunction(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, slices: offset_fn(summary).over(slices),
        lambda own, carried: F.coalesce(own, carried)["value"],
    )


def lag(column: str) -> SlicedWindowFunction:
    """Return the column's value in the previous row, or null for a group's first row."""
    return _offset_function(column, F.lag, F.max_by)


def lead(column: str) -> SlicedWindowFunction:
    """Return the column's value in the next row, or null for a group's last row."""
    return _offset_function(column, F.lead, F.min_by)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    no_larger_than: DataFrame | None = None,
    **outputs: SlicedWindowFunction,
) -> DataFrame:
    """Add `outputs` as window columns, partitioned by `keys` and sorted ascending by `order`.

    `order` must be unique within each group; negate a number to sort it descending. Without
    keys, the entire DataFrame is one group.

    A large `df` is scanned several times, so it should be materialized. If it is not, pass a
    materialized table with at least as many rows in `no_larger_than`. That table is counted
    instead, and `df` is written to scratch storage only if it may need slicing.
    """
    num_rows = row_count(df if no_larger_than is None else no_larger_than)
    slice_rows = max(SLICE_ROWS.get(df.sparkSession), num_rows // MAX_SLICES)
    if num_rows <= 2 * slice_rows:
        return _apply_unsliced_window(df, keys, order, outputs)
    if not keys:
        return _apply_sliced_window(df, keys, order, outputs, num_rows // slice_rows)

    if no_larger_than is not None:
        df = materialize(df)
    skewed_groups = _find_skewed_groups(df, keys, slice_rows)
    num_slices = skewed_groups.agg(F.sum("slices")).first()[0]
    if not num_slices:
        return _apply_unsliced_window(df, keys, order, outputs)
    skewed, non_skewed = (
        df.join(
            F.broadcast(skewed_groups), _positional_struct(keys) == F.col("_group"), how
        )
        for how in ("left_semi", "left_anti")
    )
    sliced = _apply_sliced_window(skewed, keys, order, outputs, num_slices)
    return sliced.unionByName(_apply_unsliced_window(non_skewed, keys, order, outputs))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **fractions: tuple[int, int]
) -> DataFrame:
    """Compute exact quantiles per group, along with its `row_count` and the `total` of its values.

    A fraction (a, b) selects the value at position ceil(n * a / b) among the group's n values in
    ascending order. Values are first aggregated into counts, so only distinct ones are sorted.
    """
    histogram = materialize(df.groupBy(*keys, value).agg(F.count("*").alias("copies")))
    ranked = with_window_columns(
        histogram, keys, [value], up_to=running_sum("copies"), n=group_sum("copies")
    )
    quantiles = [
        F.min(F.when(F.col("up_to") * b >= F.col("n") * a, F.col(value))).alias(name)
        for name, (a, b) in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col(value).cast("double") * F.col("copies")).alias("total"),
        *quantiles,
    )


def _positional_struct(fields: Order) -> Column:
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )


def _apply_unsliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    outputs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: func.combine(func.within_slice(window), F.lit(None))
            for name, func in outputs.items()
        }
    )


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Materialize each `_group` estimated, from a sample, to fill two or more `slices`."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    return materialize(
        df.select(_positional_struct(keys).alias("_group"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_group")
        .agg(F.floor(F.count("*") / (fraction * slice_rows)).alias("slices"))
        .where(F.col("slices") >= 2)
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    outputs: dict[str, SlicedWindowFunction],
    num_slices: int,
) -> DataFrame:
    # Range partitioning picks the boundaries. Materialize the slice ids so both reads agree.
    num_slices = max(num_slices, df.sparkSession.sparkContext.defaultParallelism)
    partitioned = df.repartitionByRange(num_slices, *keys, *order)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            func.slice_summary(_positional_struct(order)).alias(name)
            for name, func in outputs.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carried = summaries.select(
        *(F.col(name).alias(f"_carried_{name}") for name in (*keys, "_slice")),
        *(
            func.from_other_slices(F.col(name), summary_window).alias(
                f"_carried_{name}"
            )
            for name, func in outputs.items()
        ),
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in (*keys, "_slice")
    ]
    return (
        sliced.withColumns(
            {name: func.within_slice(slice_window) for name, func in outputs.items()}
        )
        .join(F.broadcast(carried), join_condition, "left")
        .withColumns(
            {
                name: func.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, func in outputs.items()
            }
        )
        .drop("_slice", *carried.columns)
    )
