"""Predict which orders will be cancelled and release their reserved stock."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.statuses import CANCELLED, DELIVERED
from stockwright.functions.times import SECONDS_PER_DAY, floor_div, timestamp_literal
from stockwright.operators.joins import join_skewed_to_aggregate
from stockwright.operators.ordered import with_window_columns, running_sum
from stockwright.plans.models.quality import (
    MAX_ITERATIONS,
    report_quality,
    require_converged,
)
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store

_NUMERIC_FEATURES = ["log_total", "log_lines", "log_account_days", "is_new_account"]
# Target-encoded using the cancellation rate of earlier orders with the same value.
_CATEGORICAL_FEATURES = ["customer_id", "warehouse_id", "hour"]
_NUM_FOLDS = 5
# Each group's rate is smoothed toward the overall rate with a prior weight of this many orders.
_PRIOR_ORDERS = 10
_NEW_ACCOUNT_DAYS = 30


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the cancellation probability of every order created at or after `cutoff`.

    Trains a logistic regression on earlier cancelled or delivered orders. The features are order
    size, account age, and cancellation rates by customer, warehouse and hour of day. The model's
    ROC AUC is published to `cancellation_quality`, along with that of a baseline that ranks orders
    by total amount alone.
    """
    store = Store(spark, data_dir, output_dir)
    orders, items, customers = store.read_all("shop_orders", "order_items", "customers")
    examples = materialize(_build_examples(orders, items, customers, cutoff))
    is_training = F.col("label").isNotNull()
    overall_rate = examples.agg(F.avg("label")).first()[0]
    if overall_rate in (None, 0, 1):
        # The training set is empty or has a single class, so there is nothing to fit.
        probability = F.lit(float(overall_rate or 0))
    else:
        examples = materialize(_with_target_encoding(examples, overall_rate))
        probability = _fit_probability_expr(examples.where(is_training))

    predictions = examples.where(~is_training).withColumn(
        "cancel_probability", probability
    )
    scores = predictions.select(
        "was_cancelled",
        F.col("cancel_probability").alias("model"),
        F.col("total_amount").cast("double").alias("baseline"),
    )
    metrics = area_under_roc(scores, "was_cancelled", ["model", "baseline"])
    report_quality(store, "cancellation_quality", "area under the ROC curve", metrics)
    return predictions.select("order_id", "was_cancelled", "cancel_probability")


def area_under_roc(df: DataFrame, label_col: str, score_cols: list[str]) -> DataFrame:
    """Return one row with each score's exact ROC AUC. Ties count half; null labels are ignored."""
    histogram = materialize(
        df.unpivot(label_col, score_cols, "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            F.count_if(F.col(label_col)).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    cumulative = with_window_columns(
        histogram, ["ranking"], ["score"], misses_so_far=running_sum("misses")
    )
    u_statistic = F.sum(F.col("hits") * (F.col("misses_so_far") - F.col("misses") / 2))
    auc = F.try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses"))
    auc_by_ranking = cumulative.groupBy("ranking").agg(auc.alias("area"))
    return auc_by_ranking.agg(
        *(
            F.max(F.when(F.col("ranking") == name, F.col("area"))).alias(name)
            for name in score_cols
        )
    )


def _build_examples(
    orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build the feature rows for training and scoring. Only training rows have a `label`."""
    status = F.col("status")
    was_cancelled = F.when(status.isin(CANCELLED, DELIVERED), status == CANCELLED)
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    created_secs = F.unix_seconds("created_at")
    account_days = (
        F.greatest(created_secs - F.unix_seconds("signed_up_at"), F.lit(0))
        / SECONDS_PER_DAY
    )
    sign_ups = customers.select(
        "customer_id", F.col("created_at").alias("signed_up_at")
    )
    fold = F.when(
        is_before_cutoff, F.pmod(F.xxhash64("order_id"), F.lit(_NUM_FOLDS))
    ).otherwise(_NUM_FOLDS)
    return (
        orders.where(~is_before_cutoff | was_cancelled.isNotNull())
        .join(
            items.groupBy("order_id").agg(F.count("*").alias("line_count")),
            "order_id",
            "left",
        )
        .join(sign_ups, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "warehouse_id",
            "total_amount",
            was_cancelled.alias("was_cancelled"),
            F.when(is_before_cutoff, was_cancelled.cast("double")).alias("label"),
            fold.alias("fold"),
            F.pmod(floor_div(created_secs, 3600), F.lit(24)).alias("hour"),
            F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0))).alias(
                "log_total"
            ),
            F.log1p(F.coalesce("line_count", F.lit(0))).alias("log_lines"),
            F.log1p(account_days).alias("log_account_days"),
            (account_days < _NEW_ACCOUNT_DAYS).cast("double").alias("is_new_account"),
        )
    )


def _with_target_encoding(examples: DataFrame, overall_rate: float) -> DataFrame:
    """Add the out-of-fold log odds of cancellation for each categorical feature.

    Excluding the row's own fold prevents target leakage. The orders to score form a separate,
    unlabelled fold, so they are encoded from all training folds and affect no encoding.
    """
    encoded = examples
    for feature in _CATEGORICAL_FEATURES:
        fold_counts = examples.groupBy(feature, "fold").agg(
            F.count_if(F.col("label") == 1).alias("cancelled"),
            F.count("label").alias("finished"),
        )
        oof_cancelled, oof_finished = (
            F.sum(name).over(Window.partitionBy(feature)) - F.col(name)
            for name in ("cancelled", "finished")
        )
        rate = (oof_cancelled + _PRIOR_ORDERS * overall_rate) / (
            oof_finished + _PRIOR_ORDERS
        )
        log_odds = fold_counts.select(
            feature, "fold", F.log(rate / (1 - rate)).alias(f"{feature}_odds")
        )
        encoded = join_skewed_to_aggregate(
            encoded, log_odds, [feature, "fold"], "inner"
        )
    return encoded


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression."""
    feature_cols = [
        *_NUMERIC_FEATURES,
        *(f"{feature}_odds" for feature in _CATEGORICAL_FEATURES),
    ]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        assembled
    )
    require_converged(model.summary.totalIterations, "the regression")
    weights = model.coefficients.toArray().tolist()
    terms = (F.col(name) * weight for name, weight in zip(feature_cols, weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
