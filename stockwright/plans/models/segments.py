"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.times import AS_OF, timestamp_literal, utc_date
from stockwright.operators.sales import purchase_totals
from stockwright.plans.models.quality import MAX_ITERATIONS, require_converged
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store

_RFM_FEATURES = ["recency_days", "order_count", "revenue"]


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with purchases into `segments` groups, numbered from 0.

    The three RFM features are log-transformed, so that a few large accounts do not form their own
    clusters, and standardized, so that each has equal weight.
    """
    customers, orders = Store(spark, data_dir).read_all("customers", "shop_orders")
    recency = F.datediff(utc_date(timestamp_literal(as_of)), utc_date("last_order_at"))
    totals = purchase_totals(customers, orders).withColumn("recency_days", recency)
    buyers = materialize(totals.select("customer_id", *_RFM_FEATURES))
    log_features = {
        f"scaled_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES
    }
    stats = buyers.agg(
        *(
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in log_features.values()
        )
    ).first()
    scaled_features = {
        name: (feature - mean) / stddev
        for (name, feature), (mean, stddev) in zip(log_features.items(), stats)
        if stddev
    }
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(0))

    assembled = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(buyers.withColumns(scaled_features))
    k_means = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01)
    model = k_means.setPredictionCol("segment").fit(assembled)
    require_converged(model.summary.numIter, "k-means")
    return model.transform(assembled).select(*buyers.columns, "segment")
