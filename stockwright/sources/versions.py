"""Version files: manifests listing the parts of each table in a store at a point in time."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from stockwright.sources import files
from stockwright.sources.schemas import SCHEMAS

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class Part:
    """One data file or directory of a table.

    With a `key`, its rows replace matching rows of earlier parts. If `sets` is given, only those
    columns change. `generation` counts how many times its data has been compacted; a table's base
    part has no generation and is never rewritten.
    """

    path: str
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    generation: int | None = None
    sets: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Table:
    """Table metadata: its parts, oldest first, and its maximum id if known.

    A derived table records snapshots of its `sources` as of its last refresh. Each snapshot's
    `stamp` is used to detect files added to an input directory since then.
    """

    schema: str
    parts: list[Part]
    last_id: int | None = None
    sources: dict[str, "Table"] = field(default_factory=dict)
    stamp: str | None = None


@dataclass(frozen=True)
class StreamPosition:
    """The table data available to a stream: the `base` path and the directories staged in `inbox`.

    `run` identifies the checkpoint and changes whenever the stream must restart from scratch.
    """

    run: str
    table: Table
    base: str | None
    inbox: list[str]


@dataclass(frozen=True)
class Version:
    """All tables of a store, and each stream's position and last published batch.

    A `reloaded` store no longer inherits logs and derived tables from its input.
    """

    number: int
    tables: dict[str, Table]
    batches: dict[str, int] = field(default_factory=dict)
    positions: dict[str, StreamPosition] = field(default_factory=dict)
    reloaded: bool = False


def get_latest_version(spark: SparkSession, store_dir: str) -> Version:
    """Return the latest version, defaulting to version 0 with any plain `NAME.parquet` tables."""
    names = files.list_names(spark, store_dir)
    version_files = (
        files.list_names(spark, f"{store_dir}/{_VERSIONS_DIR}")
        if _VERSIONS_DIR in names
        else []
    )
    latest_file = max(
        (name for name in version_files if name.endswith(".json")), default=None
    )
    if latest_file is None:
        unversioned_tables = {
            table: Table(schema, [Part(f"{store_dir}/{table}.parquet")])
            for table, schema in SCHEMAS.items()
            if f"{table}.parquet" in names
        }
        return Version(0, unversioned_tables)

    manifest = json.loads(
        files.read_text(spark, f"{store_dir}/{_VERSIONS_DIR}/{latest_file}")
    )
    tables = {name: _table(table) for name, table in manifest["tables"].items()}
    positions = {
        name: StreamPosition(**position | {"table": _table(position["table"])})
        for name, position in manifest.get("positions", {}).items()
    }
    return Version(**manifest | {"tables": tables, "positions": positions})


def _table(metadata: dict) -> Table:
    parts = [Part(**part) for part in metadata["parts"]]
    sources = {
        name: _table(source) for name, source in metadata.get("sources", {}).items()
    }
    return Table(**metadata | {"parts": parts, "sources": sources})


def commit_version(spark: SparkSession, store_dir: str, version: Version) -> None:
    """Write the version file, or raise FileExistsError if another writer committed that number."""
    path = f"{store_dir}/{_VERSIONS_DIR}/{version.number:010d}.json"
    files.create_file(spark, path, json.dumps(asdict(version), indent=1).encode())
