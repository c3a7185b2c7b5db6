"""Intermediate tables, materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockwright.session import is_local
from stockwright.sources import files

_NO_MARKER_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_EVENT_SECONDS = 10
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_written: WeakKeyDictionary[DataFrame, tuple[files.TemporaryFolder, Observation]]
_written = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage like a checkpoint. The Parquet copy also enables column pruning
    downstream and gives the optimizer accurate size statistics, so the result is broadcast only
    if it is actually small.
    """
    spark = session or frame.sparkSession
    temp_dir = files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(temp_dir.remove)
    observation = Observation()
    observed = frame.observe(observation, F.count("*").alias("rows"))
    observed.write.options(**_NO_MARKER_FILE).parquet(temp_dir.path, mode="append")
    materialized = spark.read.schema(frame.schema).parquet(temp_dir.path)
    _written[materialized] = temp_dir, observation
    return materialized


def row_count(frame: DataFrame) -> int:
    """Return the row count, reusing the count observed by `materialize` when available."""
    metrics = get_observed_metrics(_written[frame][1]) if frame in _written else {}
    return metrics["rows"] if metrics else frame.count()


def get_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics of a completed write, or an empty dict on timeout.

    The wait is bounded because a busy application may drop the listener event.
    """
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(_EVENT_SECONDS)
    return dict(metrics)


def release(*frames: DataFrame) -> None:
    """Delete the files backing `materialize` results. They must not be read afterwards."""
    for frame in frames:
        _written[frame][0].remove()


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, instead of at application exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
