"""Hadoop FileSystem helpers for file operations that the DataFrame API does not cover."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return [path.getName() for path in paths]


def stamp(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint of a file or directory to detect added or replaced files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    mtime = status.getModificationTime() if status.isFile() else None
    return (
        f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {mtime}"
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically via rename, or raise FileExistsError if the path exists."""
    directory, name = path.rsplit("/", 1)
    fs, target = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{directory}/.{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written files in `directory` so their extension matches their actual format."""
    for name in list_names(spark, directory):
        if name.endswith(old_suffix):
            fs, source = _resolve_hadoop_path(spark, f"{directory}/{name}")
            _, target = _resolve_hadoop_path(
                spark, f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(source, target):
                raise OSError(f"could not rename {directory}/{name}")


class TemporaryFolder:
    """A uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
