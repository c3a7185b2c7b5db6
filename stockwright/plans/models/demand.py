"""Forecast demand with weighted medians of each product's sales history, tuned by backtesting."""

from datetime import UTC, datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    floor_div,
    timestamp_literal,
)
from stockwright.operators.sales import sold_lines
from stockwright.plans.models.quality import report_quality
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store

# Candidate (decay, threshold) pairs for backtesting: the per-period weight decay factor, and the
# cumulative weight required of periods at or above the forecast. Decay 0 repeats the last period.
_PARAM_GRID = [(0.0, 0.5), *product((0.6, 0.75, 0.85, 0.92), (0.35, 0.42, 0.5))]


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 6, 1, tzinfo=UTC),
    days: int = 28,
    backtests: int = 3,
) -> DataFrame:
    """Forecast units sold per product for `days` days from `cutoff`, using only earlier orders.

    No earlier order is dropped or capped as an outlier: a median is robust to a one-off bulk order
    but tracks sustained bulk demand. Its weights are tuned on the last `backtests` periods.

    The result also includes the actual units sold and, as a baseline, the previous period's units.
    The total absolute errors of the model and the baseline are published to `forecast_quality`.
    """
    store = Store(spark, data_dir, output_dir)
    series = _build_time_series(
        *store.read_all("shop_orders", "order_items", "products"), cutoff, days
    )
    decay, threshold = map(F.lit, _select_best_params(series, backtests))
    forecasts = series.select(
        "product_id",
        _units_in_period(F.lit(1)).alias("baseline_units"),
        _units_in_period(F.lit(0)).alias("actual_units"),
        _forecast(F.lit(0), decay, threshold).cast("double").alias("forecast_units"),
    )
    errors = (
        F.sum(F.abs(F.col(units_col) - F.col("actual_units")))
        .cast("double")
        .alias(name)
        for name, units_col in [
            ("model", "forecast_units"),
            ("baseline", "baseline_units"),
        ]
    )
    report_quality(
        store, "forecast_quality", "summed absolute error", forecasts.agg(*errors)
    )
    return forecasts


def _build_time_series(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    days: int,
) -> DataFrame:
    """Materialize one row per product with its `periods` (units, ago), sorted by units descending.

    The period that starts at the cutoff has `ago` = 0. Periods without sales are omitted.
    """
    micros_since_cutoff = F.unix_micros("created_at") - epoch_micros(cutoff)
    periods_ago = -floor_div(micros_since_cutoff, days * MICROS_PER_DAY)
    orders_in_range = orders.where(
        F.col("created_at") < timestamp_literal(cutoff + timedelta(days))
    )
    periods = (
        sold_lines(orders_in_range, items, periods_ago.alias("ago"))
        .groupBy("product_id", "ago")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("units", "ago")), asc=False).alias(
                "periods"
            )
        )
    )
    return materialize(
        products.select("product_id").join(periods, "product_id", "left")
    )


def _units_in_period(target_period: Column) -> Column:
    matching = F.filter("periods", lambda period: period["ago"] == target_period)
    return F.coalesce(F.get(matching["units"], 0), F.lit(0))


def _forecast(target_period: Column, decay: Column, threshold: Column) -> Column:
    """Return an exponentially weighted quantile of units over the periods before `target_period`.

    Periods are scanned in descending order of units until the cumulative weight reaches `threshold`.
    """

    def accumulate_weight(acc: Column, period: Column) -> Column:
        age = period["ago"] - target_period - 1
        cumulative_weight = acc["weight"] + (1 - decay) * F.pow(decay, age)
        next_acc = F.struct(
            cumulative_weight.alias("weight"), period["units"].alias("units")
        )
        return F.when((age >= 0) & (acc["weight"] < threshold), next_acc).otherwise(acc)

    def extract_quantile(acc: Column) -> Column:
        return F.when(acc["weight"] >= threshold, acc["units"])

    initial = F.struct(F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("units"))
    return F.greatest(
        F.aggregate("periods", initial, accumulate_weight, extract_quantile), F.lit(0)
    )


def _select_best_params(series: DataFrame, backtests: int) -> tuple[float, float]:
    """Return the (decay, threshold) minimizing absolute error over all products and backtests."""
    params = F.col("setting")
    target_period = F.col("target")
    error = F.abs(
        _forecast(target_period, params[0], params[1]) - _units_in_period(target_period)
    )
    grid_results = (
        series.withColumn(
            "setting", F.explode(F.lit([list(pair) for pair in _PARAM_GRID]))
        )
        .withColumn("target", F.explode(F.sequence(F.lit(1), F.lit(max(backtests, 1)))))
        .groupBy("setting")
        .agg(F.sum(error).alias("error"))
    )
    best = grid_results.orderBy("error", "setting").first()
    return tuple(best.setting) if best else _PARAM_GRID[0]
