"""Read the shop's tables and commit changes to multiple tables atomically.

The input is a read-only directory with one `NAME.parquet` file or directory per table. A job
writes its changes to new directories under its output directory, then commits a small version
file listing the directories of every table. Readers use the latest version file, so they see all
of a job's changes or none, and an interrupted job leaves only unreferenced directories.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.session import apply_defaults
from stockwright.sources import files
from stockwright.sources.schemas import (
    SCHEMAS,
    STORE_SCHEMAS,
    get_column_names,
    primary_key,
)
from stockwright.sources.scratch import get_observed_metrics, get_checkpoint_dir
from stockwright.sources.versions import (
    Part,
    StreamPosition,
    Table,
    Version,
    commit_version,
    get_latest_version,
)

logger = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"
# Compact this many parts of the same generation into one, so streams leave few directories to scan.
_FOLDERS_PER_GENERATION = 8

# The rows of one part and its merge key, if any.
_Layer = tuple[DataFrame, list[str]]

_last_ids: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()
_current_step: ContextVar[tuple[str, int] | None] = ContextVar(
    "store_step", default=None
)


@dataclass(frozen=True)
class Change:
    """A pending write to one table. Build it with `overwrite_rows`, `append_rows` or `upsert_rows`.

    `sources` lists the tables that a derived table is refreshed from. An upsert that deletes
    nothing and updates only some columns of existing rows may list those columns in `sets`.
    """

    rows: DataFrame
    keeps_earlier_rows: bool
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    sources: Sequence[str] = ()
    sets: Sequence[str] = ()


class TableDiff(NamedTuple):
    """Rows removed and added between an earlier snapshot of a table and its current state."""

    removed: DataFrame
    added: DataFrame


def overwrite_rows(df: DataFrame, **options) -> Change:
    """Return a change that overwrites the entire table."""
    return Change(df, False, **options)


def append_rows(df: DataFrame, **options) -> Change:
    """Return a change that appends rows without modifying existing files."""
    return Change(df, True, **options)


def upsert_rows(df: DataFrame, key: Sequence[str], **options) -> Change:
    """Return a change that upserts rows by key, or deletes them where `_deleted` is true."""
    return Change(df, True, key, **options)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def recorded_last_id(df: DataFrame) -> int | None:
    """Return the maximum id of a DataFrame from `Store.read`, if its version file records one."""
    return _last_ids.get(df)


@contextmanager
def as_step(sequence: str, number: int) -> Iterator[None]:
    """Record a publish inside the block as batch `number` of `sequence`, for `Store.has_batch`."""
    token = _current_step.set((sequence, number))
    try:
        yield
    finally:
        _current_step.reset(token)


class Store:
    """The tables in `data_dir`, overlaid with the changes already published to `output_dir`.

    `data_dir` may be another job's output directory. Without `output_dir`, changes go to a new
    directory under `spark.checkpoint.dir`. An output directory supports one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = files.qualify_path(spark, str(data_dir))
        self._output_dir = output_dir and files.qualify_path(spark, str(output_dir))
        self._holds_back = False

        previous = (
            get_latest_version(spark, self._output_dir)
            if output_dir
            else Version(0, {})
        )
        input_tables = {
            name: table
            for name, table in get_latest_version(spark, self.data_dir).tables.items()
            if name in SCHEMAS or not previous.reloaded
        }
        output_tables = {
            name: table
            for name, table in previous.tables.items()
            if table.parts[-1].path.startswith(f"{self._output_dir}/{name}/")
        }
        # Previous inputs stay visible, so a later `data_dir` may contain only a new feed.
        self._version = replace(
            previous, tables=previous.tables | input_tables | output_tables
        )

    @property
    def output_dir(self) -> str:
        if not self._output_dir:
            path = f"{get_checkpoint_dir(self.spark)}/store-{uuid.uuid4().hex}"
            self._output_dir = files.qualify_path(self.spark, path)
        return self._output_dir

    @property
    def location(self) -> str:
        """The directory from which to read the store's current state."""
        return self.output_dir if self._version.number else self.data_dir

    def has(self, table: str) -> bool:
        return table in self._version.tables

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether a batch was already published, e.g. when it is replayed on restart."""
        return batch_id <= self._version.batches.get(stream, -1)

    def folders(self, table: str) -> list[str]:
        """Return the paths of the table's current parts, oldest first."""
        return [part.path for part in self._find(table).parts]

    def position(self, stream: str) -> StreamPosition | None:
        return self._version.positions.get(stream)

    def snapshot(self, table: str) -> Table:
        """Return a snapshot of the table's metadata for later use with `changes_since`."""
        metadata = self._find(table)
        base_path = metadata.parts[0].path
        is_input = base_path.endswith(f"/{table}.parquet")
        return replace(
            metadata,
            sources={},
            stamp=files.stamp(self.spark, base_path) if is_input else None,
        )

    def changes_since(self, table: str, previous: Table) -> TableDiff | None:
        """Return the changes since the `previous` snapshot, or None if the table was overwritten.

        Appends do not require scanning the base part. Unchanged rows may appear in both `removed`
        and `added`.
        """
        current = self._find(table)
        if current.parts[0] != previous.parts[0]:
            return None
        unique_parts = [
            [part for part in left.parts if part not in right.parts]
            for left, right in [(previous, current), (current, previous)]
        ]
        changed_parts = unique_parts[0] + unique_parts[1]
        key = next((part.key for part in changed_parts if part.key), None)
        if not key:
            return TableDiff(
                *(self._rows(replace(current, parts=parts)) for parts in unique_parts)
            )
        key_dfs = (
            self._scan(current.schema, part).select(key) for part in changed_parts
        )
        changed_keys = reduce(DataFrame.unionByName, key_dfs)
        removed, added = (
            self._rows(t).join(changed_keys, key, "left_semi")
            for t in (previous, current)
        )
        return TableDiff(
            removed,
            (
                added
                if unique_parts[0]
                else self._rows(replace(current, parts=unique_parts[1]))
            ),
        )

    def columns_set(self, derived: str, source: str) -> set[str] | None:
        """Return the source columns updated since the derived table was last refreshed.

        Returns None unless all other changes to the source are known to be appends.
        """
        processed = self._find(derived).sources[source].parts
        current = self._find(source).parts
        return (
            _get_updated_columns(current[len(processed) :])
            if current[: len(processed)] == processed
            else None
        )

    def backlog(self, derived: str, *sources: str) -> dict[str, TableDiff] | None:
        """Return a diff per changed source, or None if the derived table needs a full refresh."""
        snapshots = self._find(derived).sources if self.has(derived) else {}
        diffs = {}
        for source in sources:
            current = self.snapshot(source) if source in snapshots else None
            if current is None or snapshots[source].stamp != current.stamp:
                return None
            if snapshots[source].parts != current.parts:
                diffs[source] = self.changes_since(source, snapshots[source])
        return diffs if all(diffs.values()) else None

    def read(self, table: str) -> DataFrame:
        df = self._rows(self._find(table))
        _last_ids[df] = self._find(table).last_id
        return df

    def read_all(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """A table that a job keeps for itself, and that does not exist before its first run."""
        return self.read(table) if self.has(table) else empty_table(self.spark, schema)

    def forget(self, *tables: str) -> None:
        """Drop tables from the in-memory version, so the next publish starts them from scratch."""
        remaining = {
            name: table
            for name, table in self._version.tables.items()
            if name not in tables
        }
        self._version = replace(self._version, tables=remaining)

    def publish(
        self, changes: dict[str, Change], batch: tuple[str, int] | None = None
    ) -> None:
        """Write all changes in parallel, then commit them atomically.

        `batch` is the stream name and batch id that produced the changes, used by `has_batch`.
        """
        batch = batch or _current_step.get()
        dir_name = f"v{self._version.number + 1}-{uuid.uuid4().hex[:12]}"
        futures = {}
        with ThreadPoolExecutor(max(len(changes), 1)) as pool:
            for table, change in changes.items():
                write = inheritable_thread_target(self.spark)(self._write)
                path = f"{self.output_dir}/{table}/{dir_name}"
                futures[table] = pool.submit(write, table, change, path)
        self._advance(
            tables=self._version.tables
            | {table: future.result() for table, future in futures.items()},
            batches=self._version.batches | dict([batch] if batch else []),
        )
        logger.info("wrote %s to %s", ", ".join(changes) or "nothing", self.output_dir)

    def publish_position(self, stream: str, position: StreamPosition) -> None:
        self._advance(positions=self._version.positions | {stream: position})

    def reload(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite tables and drop the old data's logs, derived tables and stream positions."""
        with self.together():
            self.forget(*self._version.tables.keys() - SCHEMAS.keys())
            self._advance(batches={}, positions={}, reloaded=True)
            self.publish({table: overwrite_rows(df) for table, df in tables.items()})

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all publishes in the block as a single transaction.

        Uncommitted changes are visible only to this instance.
        """
        previous, was_in_transaction, self._holds_back = (
            self._version,
            self._holds_back,
            True,
        )
        try:
            yield
            staged = self._version
        finally:
            self._version, self._holds_back = previous, was_in_transaction
        self._advance(**vars(staged))

    def _advance(self, **fields) -> None:
        version = replace(self._version, **fields)
        if not self._holds_back:
            version = replace(version, number=version.number + 1)
            commit_version(self.spark, self.output_dir, version)
        self._version = version

    def _find(self, table: str) -> Table:
        if not self.has(table):
            raise FileNotFoundError(f"{self.data_dir} has no table {table}")
        return self._version.tables[table]

    def _rows(self, table: Table) -> DataFrame:
        if not table.parts:
            return empty_table(self.spark, table.schema)
        df = _merge_layers(
            [(self._scan(table.schema, part), part.key) for part in table.parts]
        )
        return (
            df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else df
        )

    def _scan(self, schema: str, part: Part) -> DataFrame:
        read_schema = f"{schema}, {DELETED_COLUMN} boolean" if part.key else schema
        return self.spark.read.load(part.path, part.file_format, read_schema)

    def _write(self, table: str, change: Change, path: str) -> Table:
        """Write one table's change and return its metadata for the next version."""
        df = change.rows
        columns = (
            get_column_names(table)
            if table in SCHEMAS
            else df.drop(DELETED_COLUMN).columns
        )
        schema = SCHEMAS.get(table) or df.select(columns).schema.toNullable().toDDL()
        if change.key:
            is_deleted = (
                F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
            )
            columns = [*columns, is_deleted.alias(DELETED_COLUMN)]

        is_incremental = change.keeps_earlier_rows and self.has(table)
        parts = self._version.tables[table].parts if is_incremental else []
        retained_parts, generation = _plan_compaction(parts) if parts else ([], None)
        layers = [
            (self._scan(schema, part), part.key)
            for part in parts[len(retained_parts) :]
        ]
        layers.append((df.select(columns), list(change.key)))
        output_df = _merge_layers(layers)
        observation = Observation()
        if has_ids := table in STORE_SCHEMAS and len(primary_key(table)) == 1:
            output_df = output_df.observe(
                observation, F.max(*primary_key(table)).alias("id")
            )
        output_df.write.save(
            path, change.file_format, partitionBy=list(change.partition_by)
        )

        # Appended ids exceed all existing ids, but upserted rows alone cannot give the maximum id.
        previous_max_id, max_ids = (
            self._find(table).last_id if is_incremental else None
        ), []
        max_id_unknown = (
            is_incremental and previous_max_id is None and _get_merge_key(layers)
        )
        if (
            has_ids
            and not max_id_unknown
            and (metrics := get_observed_metrics(observation))
        ):
            max_ids = [previous_max_id, metrics["id"]]
        new_part = Part(path, key=list(change.key), sets=list(change.sets))
        updated_columns = sorted(
            _get_updated_columns([*parts[len(retained_parts) :], new_part]) or []
        )
        return Table(
            schema,
            [
                *retained_parts,
                Part(
                    path,
                    change.file_format,
                    _get_merge_key(layers),
                    generation,
                    updated_columns,
                ),
            ],
            max((max_id for max_id in max_ids if max_id is not None), default=None),
            {source: self.snapshot(source) for source in change.sources},
        )


def _plan_compaction(parts: list[Part]) -> tuple[list[Part], int]:
    """Return the parts to retain and the generation of the new part that compacts the rest."""
    peer_count = _FOLDERS_PER_GENERATION - 1
    generation = 0
    while [part.generation for part in parts[-peer_count:]] == [
        generation
    ] * peer_count:
        parts, generation = parts[:-peer_count], generation + 1
    return parts, generation


def _get_updated_columns(parts: list[Part]) -> set[str] | None:
    columns_per_upsert = [part.sets for part in parts if part.key]
    return set().union(*columns_per_upsert) if all(columns_per_upsert) else None


def _get_merge_key(layers: list[_Layer]) -> list[str]:
    return next((key for _, key in layers if key), [])


def _merge_layers(layers: list[_Layer]) -> DataFrame:
    """Union the layers, dropping rows whose key appears in a later upsert layer."""
    key = _get_merge_key(layers)
    if not key or len(layers) == 1:
        return reduce(DataFrame.unionByName, (df for df, _ in layers))
    layer_dfs, key_dfs = [], []
    for index, (df, layer_key) in enumerate(layers):
        flagged = df if layer_key else df.withColumn(DELETED_COLUMN, F.lit(False))
        layer_dfs.append(flagged.withColumn("_layer", F.lit(index)))
        if layer_key and index:
            key_dfs.append(layer_dfs[-1].select(*key, "_layer"))
    merged_df = reduce(DataFrame.unionByName, layer_dfs)
    if key_dfs:
        join_conditions = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in key]
        join_conditions.append(F.col("old._layer") < F.col("new._layer"))
        upserted_keys = reduce(DataFrame.unionByName, key_dfs).alias("new")
        merged_df = merged_df.alias("old").join(
            upserted_keys, join_conditions, "left_anti"
        )
    return merged_df.drop("_layer")
