"""Look up table rows by position, using an equi-join regardless of table size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.ordered import with_window_columns, position
from stockwright.sources.scratch import materialize, row_count


class IndexedTable:
    """A materialized table with row numbers assigned in order of its first column."""

    def __init__(self, table: DataFrame):
        self._numbered = materialize(
            with_window_columns(table, [], table.columns[:1], _seat=position())
        )
        self.size = row_count(self._numbered)

    def pick(self, df: DataFrame, index: Column) -> DataFrame:
        """Join each row of `df` to this table's row at the zero-based `index`."""
        return (
            df.withColumn("_seat", index + 1)
            .join(self._numbered, "_seat")
            .drop("_seat")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Cross join `df` with this table, e.g. to pair each product with every warehouse."""
        indices = F.sequence(F.lit(0), F.lit(max(self.size - 1, 0)))
        exploded = df.withColumn("_index", F.explode(indices))
        return self.pick(exploded, F.col("_index")).drop("_index")
