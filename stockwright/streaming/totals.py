"""Running totals, updated incrementally with each batch.

Totals are stored in the published table, not in streaming state. No watermark is needed, so an
arbitrarily late row still updates its own day, and each batch's joins use adaptive query execution.
"""

from pyspark.sql import DataFrame

from stockwright.operators.joins import apply_deltas
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store


def compute_updated_totals(
    store: Store, table: str, deltas: DataFrame, key: list[str]
) -> DataFrame:
    """Add a batch's `deltas` to the stored totals and return only the new or updated rows."""
    if not store.has(table):
        return deltas
    deltas = materialize(deltas)
    return apply_deltas(
        prune_to_range(store.read(table), deltas, key[0]), deltas, key
    ).drop("before")
