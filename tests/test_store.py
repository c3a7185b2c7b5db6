import os
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stockwright.operators.identity import get_max_ids
from stockwright.sources import scratch
from stockwright.sources.scratch import (
    materialize,
    release,
    row_count,
    get_checkpoint_dir,
    short_lived,
)
from stockwright.sources.shipping import ship_package
from stockwright.sources.store import (
    DELETED_COLUMN,
    Store,
    append_rows,
    upsert_rows,
    recorded_last_id,
    overwrite_rows,
)
from tests.tables import tuples, write_tables


@pytest.fixture
def folder(make_store):
    return make_store(
        inventory=[{"quantity_on_hand": 5}, {"quantity_on_hand": 7}],
        categories=[{"name": "Old"}],
    )


def on_hand(store):
    return tuples(store.read("inventory"), "product_id", "quantity_on_hand")


def make_stock_upsert(store, product_id, quantity):
    stock_df = store.read("inventory").where(F.col("product_id") == product_id)
    return upsert_rows(
        stock_df.withColumn("quantity_on_hand", F.lit(quantity)),
        ["product_id", "warehouse_id"],
    )


def test_publish_overlays_changes_without_modifying_input(spark, folder, output_dir):
    input_files = sorted(os.listdir(folder))
    store = Store(spark, folder, output_dir)
    store.publish({"inventory": make_stock_upsert(store, 2, 9)})
    assert on_hand(store) == on_hand(Store(spark, output_dir)) == [(1, 5), (2, 9)]
    assert on_hand(Store(spark, folder)) == [(1, 5), (2, 7)]
    assert sorted(os.listdir(folder)) == input_files


def test_output_can_be_used_as_downstream_input(spark, folder, output_dir, tmp_path):
    upstream = Store(spark, folder, output_dir)
    upstream.publish({"inventory": make_stock_upsert(upstream, 2, 9)})
    downstream = Store(spark, output_dir, tmp_path / "second")
    downstream.publish({"inventory": make_stock_upsert(downstream, 1, 0)})
    assert on_hand(downstream) == [(1, 0), (2, 9)]
    assert on_hand(Store(spark, output_dir)) == [(1, 5), (2, 9)]


def test_new_input_replaces_only_unmodified_tables(spark, folder, output_dir, tmp_path):
    old_store = Store(spark, folder, output_dir)
    old_store.publish({"inventory": make_stock_upsert(old_store, 2, 9)})
    new_input_dir = write_tables(
        tmp_path / "later", skip="products", categories=[{"name": "New"}]
    )
    new_store = Store(spark, new_input_dir, output_dir)
    assert on_hand(new_store) == [(1, 5), (2, 9)]
    assert tuples(new_store.read("categories"), "name") == [("New",)]
    assert new_store.folders("products") == old_store.folders("products")
    with pytest.raises(FileNotFoundError, match="no table products"):
        Store(spark, new_input_dir).read("products")


def test_failed_write_publishes_nothing_and_can_be_retried(spark, folder, output_dir):
    store = Store(spark, folder, output_dir)
    store.publish({"inventory": make_stock_upsert(store, 2, 9)})
    failing_df = store.read("categories").withColumn(
        "name", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(PySparkException):
        store.publish(
            {
                "inventory": make_stock_upsert(store, 1, 0),
                "categories": overwrite_rows(failing_df),
            }
        )

    reopened = Store(spark, folder, output_dir)
    assert on_hand(reopened) == [(1, 5), (2, 9)]
    assert tuples(reopened.read("categories"), "name") == [("Old",)]
    reopened.publish({"inventory": make_stock_upsert(reopened, 1, 0)})
    assert on_hand(Store(spark, output_dir)) == [(1, 0), (2, 9)]


def test_stale_writer_is_rejected(spark, folder, output_dir):
    writer = Store(spark, folder, output_dir)
    stale_writer = Store(spark, folder, output_dir)
    writer.publish({"inventory": make_stock_upsert(writer, 1, 1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"inventory": make_stock_upsert(stale_writer, 1, 2)})
    assert on_hand(Store(spark, output_dir)) == [(1, 1), (2, 7)]


def test_incremental_changes_are_compacted(spark, folder, output_dir):
    store = Store(spark, folder, output_dir)
    expected = {key: -1 for key in range(6)}
    store.publish(
        {"notes": overwrite_rows(spark.range(6).withColumn("note", F.lit(-1)))}
    )
    for step in range(18):
        key = step % 4 if step % 3 else 100 + step
        change_df = spark.range(key, key + 1, numPartitions=1).withColumn(
            "note", F.lit(step)
        )
        is_delete = step % 3 == 2
        upsert = upsert_rows(
            change_df.withColumn(DELETED_COLUMN, F.lit(is_delete)), ["id"]
        )
        store.publish({"notes": upsert if step % 3 else append_rows(change_df)})
        expected[key] = step
        if is_delete:
            del expected[key]
        if step in (6, 7, 8, 17):
            assert dict(tuples(store.read("notes"))) == expected
    assert len(store.folders("notes")) == 5


def test_transaction_commits_or_rolls_back_atomically(spark, folder, output_dir):
    store = Store(spark, folder, output_dir)
    with pytest.raises(ConnectionError), store.together():
        store.publish({"inventory": make_stock_upsert(store, 1, 0)})
        raise ConnectionError("made-up failure")
    with store.together():
        store.publish({"inventory": make_stock_upsert(store, 2, 9)})
        assert (
            on_hand(store)
            == [(1, 5), (2, 9)]
            != on_hand(Store(spark, folder, output_dir))
        )
    assert on_hand(Store(spark, output_dir)) == [(1, 5), (2, 9)]


def test_last_id_is_recorded_only_when_known(spark, make_store, output_dir):
    store = Store(spark, make_store(categories=[{}, {}]), output_dir)
    first_row_df = store.read("categories").where("category_id = 1")
    changes = [
        *[(upsert_rows(first_row_df, ["category_id"]), None, 2)] * 7,
        (append_rows(first_row_df.limit(0)), None, 2),
        (
            append_rows(first_row_df.withColumn("category_id", F.lit(3).cast("long"))),
            3,
            3,
        ),
        (upsert_rows(first_row_df, ["category_id"]), 3, 3),
        (append_rows(first_row_df.limit(0)), 3, 3),
        (overwrite_rows(first_row_df), 1, 1),
    ]
    for change, recorded_id, max_id in changes:
        store.publish({"categories": change})
        categories_df = Store(spark, output_dir).read("categories")
        assert (recorded_last_id(categories_df), *get_max_ids(categories_df)) == (
            recorded_id,
            max_id,
        )


def test_materialize_counts_rows_during_write(spark):
    materialized_dfs = [
        materialize(spark.range(5).where(F.col("id") < limit)) for limit in (0, 3)
    ]
    release(*materialized_dfs)
    assert list(map(row_count, materialized_dfs)) == [0, 3]


def test_row_count_is_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_EVENT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    assert row_count(materialize(spark.range(4))) == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_package_is_shipped_once_from_checkpoint_dir(spark):
    for _ in range(2):
        ship_package(spark)
    (package_path,) = spark.sparkContext.listFiles
    assert spark.conf.get("spark.checkpoint.dir") in package_path


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_short_lived_removes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    with short_lived():
        assert materialize(retained_df).count() == 3
        assert set(os.listdir(checkpoint_dir)) > initial_entries
    assert set(os.listdir(checkpoint_dir)) == initial_entries
    assert retained_df.count() == 3
