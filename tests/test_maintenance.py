"""Tests for the tables maintenance jobs publish. Returned rows are compared with SQL elsewhere."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwright.plans.audits.reconciliation import reconcile_order_totals
from stockwright.plans.audits.rules import audit_foreign_keys, audit_summary
from stockwright.plans.maintenance import copies, deletes, repairs
from stockwright.plans.reports import daily
from stockwright.plans.serving.statuses import (
    expire_pending_orders,
    record_direct_status_changes,
)
from stockwright.sources.store import Store
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    read_tables,
    tuples,
)


def list_parquet_files(store, table):
    return [
        path
        for folder in store.folders(table)
        for path in Path(urlparse(folder).path).rglob("*.parquet")
    ]


@pytest.mark.parametrize(
    ("job", "did_something"),
    [
        (repairs.rebuild_reservations, "changed"),
        (repairs.backfill_creation_history, "true"),
        (repairs.deduplicate_order_lines, "removed_lines > 0"),
        (repairs.merge_duplicate_customers, "true"),
        (deletes.purge_cancelled_orders, "true"),
        (record_direct_status_changes, "true"),
        (daily.refresh_daily_sales, "true"),
    ],
)
def test_maintenance_job_is_idempotent(
    spark, messy_dir, output_dir, job, did_something
):
    assert not job(spark, messy_dir, output_dir).where(did_something).isEmpty()
    assert job(spark, messy_dir, output_dir).where(did_something).isEmpty()


def test_expired_order_is_not_cancelled_twice(spark, messy_dir, output_dir):
    rejected_df = expire_pending_orders(spark, messy_dir, output_dir).where(
        "sqlstate IS NOT NULL"
    )
    rerun_df = expire_pending_orders(spark, messy_dir, output_dir)
    assert tuples(rerun_df, "order_id") == tuples(rejected_df, "order_id")


def test_purge_deletes_only_reported_rows(spark, messy_dir, output_dir):
    purged_keys = set(
        tuples(
            deletes.purge_cancelled_orders(spark, messy_dir, output_dir).drop(
                "order_id"
            )
        )
    )
    for table in ("shop_orders", "order_items", "order_status_history", "inventory"):
        before = tuples(Store(spark, messy_dir).read(table))
        expected = [row for row in before if (table, row[0]) not in purged_keys]
        assert tuples(Store(spark, output_dir).read(table)) == expected


def test_only_unreferenced_inactive_products_are_deleted(spark, make_store, output_dir):
    store_dir = make_store(
        products=[{"is_active": False}] * 3 + [{}],
        inventory=[{"product_id": 1}],
        order_items=[{"order_id": 1, "product_id": 2}],
    )
    deletes.delete_inactive_products(spark, store_dir, output_dir)
    assert tuples(Store(spark, output_dir).read("products"), "product_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_customer_merge_does_not_drop_or_orphan_orders(spark, messy_dir, output_dir):
    merged_df = repairs.merge_duplicate_customers(spark, messy_dir, output_dir)
    survivor_ids = dict(tuples(merged_df, "customer_id", "survivor_id"))
    expected_orders = [
        order
        | {"customer_id": survivor_ids.get(order["customer_id"], order["customer_id"])}
        for order in read_tables(messy_dir)["shop_orders"]
    ]
    assert_same_rows(Store(spark, output_dir).read("shop_orders"), expected_orders)
    assert_same_rows(
        audit_foreign_keys(spark, output_dir),
        run_reference_sql("audit_foreign_keys", messy_dir),
    )


def test_reconciliation_corrects_all_but_out_of_range_totals(
    spark, messy_dir, output_dir
):
    mismatches = collect_dicts(reconcile_order_totals(spark, messy_dir, output_dir))
    uncorrectable = [
        row for row in mismatches if not 0 <= row["computed_total"] < 10**10
    ]
    assert 0 < len(uncorrectable) < len(mismatches)
    assert_same_rows(
        Store(spark, output_dir).read("uncorrectable_totals").drop("sqlstate"),
        uncorrectable,
    )
    assert_same_rows(reconcile_order_totals(spark, output_dir), uncorrectable)


def test_audit_summary_matches_individual_audits(spark, messy_dir):
    expected = Counter(
        row["constraint_name"]
        for row in run_reference_sql("audit_check_constraints", messy_dir)
    )
    for audit, allowed_count in [("audit_unique_keys", 1), ("audit_foreign_keys", 0)]:
        for row in run_reference_sql(audit, messy_dir):
            expected[row["constraint_name"]] += row["row_count"] - allowed_count
    summary = collect_dicts(audit_summary(spark, messy_dir))
    assert (
        Counter({row["constraint_name"]: row["violating_rows"] for row in summary})
        == expected
    )
    sqlstate_counts = Counter(row["sqlstate"] for row in summary)
    assert sqlstate_counts == {"23502": 41, "23514": 18, "23505": 13, "23503": 8}


def test_audit_summary_detects_nulls_and_duplicate_keys(spark, make_store):
    store_dir = make_store(categories=[{"category_id": 1, "name": None}] * 3)
    violations_df = audit_summary(spark, store_dir).where(F.col("violating_rows") > 0)
    assert tuples(violations_df, "constraint_name", "violating_rows") == [
        ("categories_name_not_null", 3),
        ("categories_pkey", 2),
    ]


def test_refresh_matches_rebuild_and_keeps_existing_files(
    spark, messy_dir, output_dir, tmp_path
):
    daily.daily_sales(spark, messy_dir, output_dir)
    old_folders = Store(spark, output_dir).folders(daily.DAILY_SALES_TABLE)
    daily.refresh_daily_sales(spark, messy_dir, output_dir)
    assert Store(spark, output_dir).folders(daily.DAILY_SALES_TABLE)[:-1] == old_folders

    record_direct_status_changes(spark, messy_dir, tmp_path / "edited")
    rebuilt = tuples(daily.daily_sales(spark, tmp_path / "edited"))
    refreshed_df = daily.read_daily_sales(
        spark, output_dir, date(1900, 1, 1), date(2100, 1, 1)
    )
    assert tuples(refreshed_df) == rebuilt
    start, end = date(2026, 2, 28), date(2026, 4, 1)
    in_range = [row for row in rebuilt if start <= row[0] <= end]
    assert tuples(daily.read_daily_sales(spark, output_dir, start, end)) == in_range


def test_date_range_read_prunes_month_partitions(spark, messy_dir, output_dir):
    copies.cluster_orders_by_date(spark, messy_dir, output_dir)
    orders_df = Store(spark, messy_dir).read("shop_orders")
    late_df = orders_df.withColumn("order_id", F.col("order_id") + 1)
    copies.append_orders_by_date(spark, output_dir, late_df)
    for path in list_parquet_files(Store(spark, output_dir), copies.ORDERS_BY_DATE):
        if "month=2026-03-01" not in path.parts:
            # Deliberately corrupt the file so the read fails unless its partition is pruned.
            path.write_bytes(b"not parquet")

    start, end = date(2026, 3, 2), date(2026, 3, 31)
    expected = [
        row
        for row in collect_dicts(orders_df.union(late_df))
        if start <= row["created_at"].date() <= end
    ]
    assert_same_rows(
        copies.read_orders_by_date(spark, output_dir, start, end), expected
    )


def test_customer_clustered_files_have_non_overlapping_ranges(
    spark, sample_dir, output_dir
):
    copies.cluster_orders_by_customer(spark, sample_dir, output_dir)
    store = Store(spark, output_dir)
    assert tuples(store.read(copies.ORDERS_BY_CUSTOMER)) == tuples(
        store.read("shop_orders")
    )
    file_stats = [
        pq.read_metadata(path).row_group(0).column(1).statistics
        for path in list_parquet_files(store, copies.ORDERS_BY_CUSTOMER)
    ]
    ranges = sorted((stats.min, stats.max) for stats in file_stats)
    assert len(ranges) == spark.sparkContext.defaultParallelism
    assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))


def test_json_export_overwrites_previous_export(spark, messy_dir, output_dir):
    first_export = tuples(
        copies.export_orders_json(spark, messy_dir, output_dir), "document"
    )
    copies.export_orders_json(spark, messy_dir, output_dir)
    (export_dir,) = Store(spark, output_dir).folders(copies.ORDERS_JSON)
    assert tuples(spark.read.text(export_dir)) == first_export
