"""Helpers for at-least-once request feeds and their processed-request logs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.sources.store import Store

_ARGUMENTS_BY_KIND = {
    "check": ["product_id", "warehouse_id"],
    "reserve": ["product_id", "warehouse_id", "quantity"],
    "order": ["customer_id", "warehouse_id", "items_json"],
}
# An id range up to this size covers only a few row groups, so it is not worth splitting.
_NARROW_SPAN = 2_000_000
_NUM_BUCKETS = 64


def select_requests_by_kind(stock_requests: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated stock requests of the given kind, with that kind's argument columns."""
    matching = stock_requests.where(F.col("kind") == kind)
    return matching.select(
        "request_id", "requested_at", *_ARGUMENTS_BY_KIND[kind]
    ).distinct()


def prune_to_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `table` to the value ranges of `column` in `batch`, ahead of joining the two.

    Ids increase in arrival order, so a small batch covers a narrow range and the scan skips most
    files. A wide id range is split into equal-width buckets, each filtered by its own min and max,
    so a few late-arriving rows add only a few files to the scan instead of the entire range.
    """
    key_col = F.col(column)
    ranges = batch.agg(F.min(key_col), F.max(key_col)).collect()
    min_key, max_key = ranges[0]
    if isinstance(min_key, int) and max_key - min_key > _NARROW_SPAN:
        bucket = F.call_function(
            "div", key_col, F.lit((max_key - min_key) // _NUM_BUCKETS)
        )
        ranges = batch.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    return table.where(
        reduce(or_, (key_col.between(*map(F.lit, bounds[-2:])) for bounds in ranges))
    )


def filter_unprocessed(
    store: Store,
    log_table: str,
    df: DataFrame,
    join_keys: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Return the rows of `df` that have no entry in `log_table`.

    Jobs publish their log together with their table changes, so the result is exactly the
    unprocessed rows, even after duplicate deliveries, batch replays or reruns.
    """
    if not store.has(log_table):
        return df
    return df.join(
        prune_to_range(store.read(log_table), df, join_keys[0]),
        list(join_keys),
        "left_anti",
    )
