"""Run a streaming query and publish its micro-batches to the store.

A stream reads new files in a table's input directory and rows that jobs append to the table in the
store. It processes all available data and stops; rerun it with the same `output_dir` to resume.
With a different output directory, or if rows it has already read were updated or deleted, it
resets the tables it owns and restarts from scratch to avoid double counting.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.scratch import materialize, short_lived
from stockwright.sources.store import Change, Store, empty_table
from stockwright.sources.versions import StreamPosition, Table

Changes = dict[str, Change]


class Stream:
    """A named stream that writes to a store. Call `read` for each source, then `publish_batches`."""

    def __init__(self, store: Store, name: str, files_per_batch: int | None = None):
        self.store = store
        self._name = name
        self._files_per_batch = files_per_batch
        self._folder = f"{store.output_dir}/_streams/{name}"
        self._runs = []

    def read(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema, oldest file first."""
        key = f"{self._name}/{table}"
        snapshot = self.store.snapshot(table)
        previous = self.store.position(key)
        position = (
            previous
            and self._continued(previous, table, snapshot)
            or self._started(table, snapshot)
        )
        if position != previous:
            self.store.publish_position(key, position)
        self._runs.append(position.run)

        reader = self.store.spark.readStream.schema(SCHEMAS[table])
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # The file source requires a directory or a glob; a glob also matches single-file tables.
        df = reader.parquet(
            f"{self._folder}/inbox/{{{','.join(position.inbox) or 'none'}}}"
        )
        if position.base:
            parent, name = position.base.rsplit("/", 1)
            df = reader.parquet(f"{parent}/{{{name}}}").union(df)
        return df

    def publish_batches(
        self,
        df: DataFrame,
        build_changes: Callable[[Store, DataFrame], Changes],
        owned_tables: Sequence[str] = (),
        follow_up: Callable[[Store], Changes] | None = None,
        output_mode: str = "append",
    ) -> None:
        """Publish each batch's changes exactly once, until all available data is processed.

        The batch id is committed with the changes. If the job stops after that but before Spark
        checkpoints the batch, the replayed batch is skipped. `follow_up` refreshes derived tables
        with every batch, and again at the end to pick up writes by other jobs.
        """
        store, run_id = self.store, "-".join(self._runs)

        def commit_batch(batch: DataFrame, batch_id: int | None) -> None:
            if not batch_id:
                store.forget(*owned_tables)
            batch_key = None if batch_id is None else (run_id, batch_id)
            if follow_up is None:
                store.publish(build_changes(store, batch), batch_key)
                return
            with store.together():
                store.publish(build_changes(store, batch), batch_key)
                store.publish(follow_up(store))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived():
                # Even a replayed batch must be computed, or the query would not commit its state.
                materialized_batch = materialize(batch, store.spark)
                if not store.has_batch(run_id, batch_id):
                    commit_batch(materialized_batch, batch_id)

        query = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self._folder}/{run_id}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not store.has_batch(run_id, 0):
            # No files have arrived yet. Commit an empty batch so the tables exist for readers.
            commit_batch(empty_table(store.spark, df.schema), None)
        elif follow_up and (pending_changes := follow_up(store)):
            store.publish(pending_changes)

    def _continued(
        self, previous: StreamPosition, table: str, snapshot: Table
    ) -> StreamPosition | None:
        """Stage new rows and return the updated position, or None unless changes are append-only."""
        if previous.base is None and previous.table.stamp != snapshot.stamp:
            return None
        if previous.table.parts == snapshot.parts:
            return previous
        diff = self.store.changes_since(table, previous.table)
        if diff is None or not diff.removed.exceptAll(diff.added).isEmpty():
            return None
        staged_dir = self._deliver(diff.added.exceptAll(diff.removed))
        return replace(previous, table=snapshot, inbox=[*previous.inbox, staged_dir])

    def _started(self, table: str, snapshot: Table) -> StreamPosition:
        """Return a new run's position, staging a copy of the table if its base rows have changed."""
        run_id = uuid.uuid4().hex
        base_part = snapshot.parts[0]
        initial_position = StreamPosition(
            run_id, replace(snapshot, parts=[base_part]), base_part.path, []
        )
        return self._continued(initial_position, table, snapshot) or StreamPosition(
            run_id, snapshot, None, [self._deliver(self.store.read(table))]
        )

    def _deliver(self, df: DataFrame) -> str:
        dir_name = uuid.uuid4().hex
        df.write.parquet(f"{self._folder}/inbox/{dir_name}")
        return dir_name
