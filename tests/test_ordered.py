"""Sliced windows match native Spark windows without sending a skewed group to a single task."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockwright.operators import ordered
from stockwright.session import SLICE_ROWS
from stockwright.sources.scratch import materialize
from tests.tables import NOON, assert_same_rows, tuples

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def events(spark):
    """Return events with two hot keys (one null), many tied timestamps and null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randint(1, 200)}"]),
            NOON + timedelta(microseconds=rng.choice([0, 0, rng.randint(1, 900)])),
            event_id,
            rng.choice([None, rng.randint(-5, 9)]),
        )
        for event_id in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]
    return materialize(
        spark.createDataFrame(rows, "key string, at timestamp, id long, value int")
    )


@pytest.mark.parametrize("slice_rows", [10, 250, 1_000_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_results_match_native_window(events, configure, keys, slice_rows):
    configure({SLICE_ROWS.key: slice_rows})
    order_by = [F.col("at"), -F.col("id")]
    result = ordered.with_window_columns(
        events,
        keys,
        order_by,
        place=ordered.position(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert_same_rows(result, tuples(expected_df))


def test_hot_key_is_distributed_across_partitions(events, configure):
    configure(
        {SLICE_ROWS.key: 40, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    ranked_df = ordered.with_window_columns(
        events, ["key"], ["at", "id"], place=ordered.position()
    )
    rows = tuples(ranked_df, "key", "place", F.spark_partition_id())
    rows_per_partition = Counter(
        partition_id for key, _, partition_id in rows if key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_quantiles_are_exact(events, configure):
    configure({SLICE_ROWS.key: 50})
    values = sorted(event_id // 2 for (event_id,) in tuples(events, "id"))
    values_df = events.select(F.floor(F.col("id") / 2).alias("half"))
    row = ordered.exact_quantiles(
        values_df, [], "half", first=(1, ROW_COUNT), third=(1, 3), last=(1, 1)
    ).first()
    assert tuple(row) == (
        ROW_COUNT,
        sum(values),
        values[0],
        values[ROW_COUNT // 3 - 1],
        values[-1],
    )
