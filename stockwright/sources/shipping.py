"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from importlib.resources import files as package_files
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from stockwright.sources import files
from stockwright.sources.scratch import get_checkpoint_dir

_ARCHIVE_NAME = "stockwright.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it with `addPyFile`, unless it has already been shipped."""
    sc = spark.sparkContext
    root = package_files("stockwright")
    with _ship_lock:
        if isinstance(root, Path) and not any(
            f.endswith(_ARCHIVE_NAME) for f in sc.listFiles
        ):
            path = f"{files.TemporaryFolder(spark, get_checkpoint_dir(spark)).path}/{_ARCHIVE_NAME}"
            files.create_file(spark, path, _zip_package(root))
            sc.addPyFile(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
