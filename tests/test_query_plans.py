"""Physical query plans include the optimizations that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from stockwright.operators.joins import join_skewed_to_aggregate
from stockwright.plans.maintenance.copies import cluster_orders_by_customer
from stockwright.plans.reports.customers import customer_orders
from stockwright.plans.reports.history import order_history
from stockwright.plans.reports.sales import best_selling_products
from stockwright.plans.reports.stock import product_inventory_summary
from stockwright.shop import Shop
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.scratch import materialize
from tests.tables import assert_same_rows, run_reference_sql, tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_pushed_filters(plan):
    return " ".join(re.findall("PushedFilters: (.*)", plan))


def test_best_sellers_use_filter_pushdown_top_k_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(best_selling_products(spark, sample_dir))
    for predicate in (
        "GreaterThanOrEqual(created_at",
        "LessThan(created_at",
        "In(status",
    ):
        assert predicate in extract_pushed_filters(plan)
    assert "TakeOrderedAndProject" in plan
    assert "description" not in plan and "total_amount" not in plan


def test_customer_and_order_lookups_push_down_id_filters(spark, messy_dir, plan_of):
    assert "EqualTo(customer_id,1)" in extract_pushed_filters(
        plan_of(customer_orders(spark, messy_dir, 1))
    )
    assert "EqualTo(order_id,10)" in extract_pushed_filters(
        plan_of(order_history(spark, messy_dir, 10))
    )


@pytest.mark.parametrize(
    "wanted", [{"product_id": 2}, {"sku": "SKU-2"}, {"category": "tools"}]
)
def test_inventory_summary_applies_and_pushes_down_filters(
    spark, messy_dir, plan_of, wanted
):
    all_rows = run_reference_sql("product_inventory_summary", messy_dir)
    summary_df = product_inventory_summary(spark, messy_dir, **wanted)
    assert_same_rows(
        summary_df, [row for row in all_rows if wanted.items() <= row.items()]
    )
    assert "EqualTo(" in extract_pushed_filters(plan_of(summary_df))


def test_summary_view_filter_is_pushed_down_to_both_scans(spark, messy_dir, plan_of):
    product_inventory_summary(spark, messy_dir)
    plan = plan_of(
        spark.sql("SELECT * FROM product_inventory_summary WHERE product_id = 2")
    )
    assert extract_pushed_filters(plan).count("EqualTo(product_id,2)") == 2


def test_late_arriving_row_does_not_widen_batch_scan_range(spark, plan_of):
    table_df = materialize(spark.range(0, 10**9, 10**6))
    ids = [(5 * 10**6,), (998 * 10**6,), (999 * 10**6,)]
    pruned_df = prune_to_range(
        table_df, spark.createDataFrame([*ids, (None,)], "id long"), "id"
    )
    assert tuples(pruned_df) == ids
    assert "Or(" in extract_pushed_filters(plan_of(pruned_df))


def test_sql_best_sellers_push_down_date_filters(spark, sample_dir, plan_of):
    query = "SELECT * FROM get_best_selling_products('2026-01-01', '2026-01-31', 3)"
    filters = extract_pushed_filters(plan_of(Shop(spark, sample_dir).sql(query)))
    assert (
        "GreaterThanOrEqual(created_at" in filters and "LessThan(created_at" in filters
    )


def test_first_page_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(cluster_orders_by_customer(spark, messy_dir)),
    )


def test_join_to_own_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(90_000))
    )
    joined_df = join_skewed_to_aggregate(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
