"""Report model performance on held-out orders against a simple baseline."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.sources.store import Store, overwrite_rows

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000


def require_converged(iterations: int, model_name: str) -> None:
    """Raise `ArithmeticError` if training hit `MAX_ITERATIONS` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model_name} did not converge in {MAX_ITERATIONS} iterations"
        )


def report_quality(
    store: Store, table: str, metric_name: str, metrics: DataFrame
) -> None:
    """Publish and log a single row with the `model` and `baseline` metric values."""
    report = metrics.select(F.lit(metric_name).alias("metric"), "model", "baseline")
    store.publish({table: overwrite_rows(report)})
    row = store.read(table).first()
    logger.info(
        "%s, %s: model %s, baseline %s", table, metric_name, row.model, row.baseline
    )
