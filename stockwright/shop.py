"""Single-request API over a store, for notebooks, support work and tests.

Each call runs the batch job logic on one request, so expect seconds of latency, not milliseconds.
Use the jobs in `stockwright.plans` for bulk workloads. A rejected call raises
`RequestRejectedError` and leaves the store unchanged.
"""

import json
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.errors import RequestRejectedError
from stockwright.functions.times import timestamp_literal
from stockwright.operators import edits, history, lifecycle, order_intake, stock
from stockwright.operators.reservations import decide_reservations, reserved_units
from stockwright.plans import tables
from stockwright.plans.maintenance.updates import (
    Update,
    validate_update,
    build_update_changes,
)
from stockwright.plans.reports.customers import customer_orders
from stockwright.plans.reports.history import order_history
from stockwright.plans.reports.sales import best_selling_products
from stockwright.plans.views import register_views
from stockwright.sources import files
from stockwright.sources.schemas import FEED_SCHEMAS, STORE_SCHEMAS
from stockwright.sources.scratch import materialize, row_count, short_lived
from stockwright.sources.store import Store, append_rows, empty_table, overwrite_rows


class Shop:
    """Client for the store in `data_dir`. Every accepted change is published to `output_dir`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.store = Store(spark, data_dir, output_dir)

    @classmethod
    def create(cls, spark: SparkSession, directory: str) -> Self:
        """Create a store with eight empty tables in a new or empty directory."""
        if files.list_names(spark, directory):
            raise FileExistsError(directory)
        shop = cls(spark, directory, directory)
        shop.store.publish(
            {
                table: overwrite_rows(empty_table(spark, schema))
                for table, schema in STORE_SCHEMAS.items()
            }
        )
        return shop

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run Spark SQL against the current tables and the views from `register_views`."""
        register_views(self.store)
        return self.spark.sql(query, args=parameters)

    def customer_orders(self, customer_id: int) -> DataFrame:
        """Return a customer's orders, newest first."""
        return customer_orders(self.spark, self.store.location, customer_id)

    def order_history(self, order_id: int) -> DataFrame:
        """Return an order's status changes, oldest first."""
        return order_history(self.spark, self.store.location, order_id).orderBy("step")

    def best_selling_products(
        self, start: date, end: date, limit: int = 10
    ) -> DataFrame:
        """Return the top products by units sold from `start` through `end` (UTC dates)."""
        return best_selling_products(self.spark, self.store.location, start, end, limit)

    def product_availability(self, product_id: int, warehouse_id: int) -> Row:
        """Return a product's on-hand, reserved and available quantities in a warehouse."""
        lookup = self._request(
            "stock_requests", product_id=product_id, warehouse_id=warehouse_id
        )
        result = _require_accepted(
            stock.look_up(lookup, tables.read_stock_tables(self.store))
        )
        return Row(
            **{
                name: result[name]
                for name in (*stock.QUANTITY_COLUMNS, "quantity_available")
            }
        )

    @short_lived()
    def reserve_stock(self, product_id: int, warehouse_id: int, quantity: int) -> int:
        """Reserve stock and return the remaining available quantity."""
        request = self._request(
            "stock_requests",
            product_id=product_id,
            warehouse_id=warehouse_id,
            quantity=quantity,
        )
        decision = materialize(
            decide_reservations(request, tables.read_stock_tables(self.store))
        )
        remaining = _require_accepted(decision).remaining
        self.store.publish(
            tables.build_stock_changes(self.store, reserved_units(decision))
        )
        return remaining

    @short_lived()
    def create_order(
        self, customer_id: int, warehouse_id: int, items: str | list[dict]
    ) -> int:
        """Create a pending order from line items (product_id, quantity) and return its id."""
        items_json = json.dumps(items) if isinstance(items, list) else items
        request = self._request(
            "stock_requests",
            customer_id=customer_id,
            warehouse_id=warehouse_id,
            items_json=items_json,
        )
        intake = tables.run_intake(self.store, order_intake.build_order_calls(request))
        order_id = _require_accepted(intake.decisions).order_id
        self.store.publish(tables.build_intake_changes(self.store, intake))
        return order_id

    @short_lived()
    def update_order_status(self, order_id: int, new_status: str) -> str:
        """Apply a single status transition to an order and return its previous status."""
        request = self._request(
            "status_requests", order_id=order_id, new_status=new_status
        )
        current_tables = self.store.read_all("shop_orders", "order_items", "inventory")
        updates = lifecycle.decide_statuses(request, *current_tables)
        decision = _require_accepted(updates.decisions)
        if decision.outcome == "changed":
            self.store.publish(
                tables.status_changes_from_decisions(self.store, updates.decisions)
                | tables.build_stock_changes(self.store, updates.movements)
            )
        return decision.previous_status

    def insert(self, table: str, rows: DataFrame) -> DataFrame:
        """Atomically insert rows in `row_id` order and return them with their ids.

        Missing columns are filled with defaults, and each new order gets an initial history row.
        """
        validated = edits.validate_inserts(
            table, rows, self.store.read, datetime.now(UTC)
        )
        inserted = _require_all_accepted(validated, "row_id")
        changes = {table: append_rows(inserted)}
        if table == "shop_orders":
            existing_history = self.store.read("order_status_history")
            orders = history.with_history_ids(inserted, existing_history, ["order_id"])
            new_history = history.creation_rows(orders, F.col("history_id"))
            changes["order_status_history"] = append_rows(new_history)
        self.store.publish(changes)
        return inserted

    @short_lived()
    def update(self, table: str, condition: Column | str, **values) -> int:
        """Atomically update the matching rows with the given values or expressions.

        Adds a history row for each order whose status changes. Returns the number of matched rows.
        """
        update = Update(
            table, condition, {name: F.lit(value) for name, value in values.items()}
        )
        validated = validate_update(self.store, update)
        _require_all_accepted(validated, validated.columns[0])
        self.store.publish(
            build_update_changes(self.store, update, validated, datetime.now(UTC))
        )
        return row_count(validated)

    @short_lived()
    def delete(self, table: str, condition: Column | str) -> None:
        """Delete the matching rows, cascading to dependent rows.

        Nothing is deleted if a foreign key restricts the deletion of any row.
        """
        matching = self.store.read(table).where(condition)
        validated = edits.validate_deletes(table, matching, self.store.read)
        remaining = edits.get_remaining_rows(
            table,
            _require_all_accepted(validated, matching.columns[0]),
            self.store.read,
        )
        self.store.publish({name: overwrite_rows(df) for name, df in remaining.items()})

    def _request(self, feed: str, **arguments) -> DataFrame:
        """Build a single-row request at the current time, casting arguments to the feed schema."""
        schema = StructType.fromDDL(FEED_SCHEMAS[feed])
        arg_cols = {
            name: F.lit(value).cast(schema[name].dataType)
            for name, value in arguments.items()
        }
        time_cols = {"requested_at": timestamp_literal(datetime.now(UTC))}
        return (
            self.spark.range(1, numPartitions=1)
            .toDF("request_id")
            .withColumns(time_cols | arg_cols)
        )


def _require_accepted(decision: DataFrame) -> Row:
    (row,) = decision.collect()
    if row.sqlstate:
        raise RequestRejectedError(row.sqlstate, row.message)
    return row


def _require_all_accepted(validated: DataFrame, sort_col: str) -> DataFrame:
    first_rejected = (
        validated.where(F.col("refusal").isNotNull()).orderBy(sort_col).first()
    )
    if first_rejected:
        raise RequestRejectedError(*first_rejected.refusal)
    return validated.drop("refusal")
