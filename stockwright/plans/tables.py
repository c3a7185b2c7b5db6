"""Shared helpers for groups of store tables that are read or written together."""

from pyspark.sql import DataFrame

from stockwright.operators import history, lifecycle, order_intake
from stockwright.operators.order_intake import IntakeResult, OrderTables
from stockwright.operators.reservations import reserved_units
from stockwright.operators.stock import StockTables, apply_stock_movements
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.store import Change, Store, append_rows, upsert_rows


def read_stock_tables(store: Store) -> StockTables:
    return StockTables(*store.read_all(*StockTables._fields))


def read_order_tables(store: Store) -> OrderTables:
    return OrderTables(*store.read_all(*OrderTables._fields))


def run_intake(store: Store, calls: DataFrame) -> IntakeResult:
    """Run order intake against the store's current tables."""
    return order_intake.process_calls(
        calls,
        store.read("customers"),
        read_stock_tables(store),
        read_order_tables(store),
    )


def build_intake_changes(store: Store, intake: IntakeResult) -> dict[str, Change]:
    """Build the table changes for the orders created and the stock reserved by an intake."""
    return build_new_order_changes(intake.new_rows) | build_stock_changes(
        store, reserved_units(intake.lines)
    )


def build_new_order_changes(new_rows: OrderTables) -> dict[str, Change]:
    """Build appends for new orders, their lines and their creation history."""
    return {table: append_rows(df) for table, df in new_rows._asdict().items()}


def build_stock_changes(store: Store, movements: DataFrame) -> dict[str, Change]:
    """Build an upsert for the inventory rows affected by the stock movements."""
    return {
        "inventory": upsert_rows(
            apply_stock_movements(store.read("inventory"), movements), STOCK_KEY
        )
    }


def build_status_changes(
    store: Store, new_history: DataFrame, orders: DataFrame | None = None
) -> dict[str, Change]:
    """Build an append for new history rows and an upsert setting their orders' latest status.

    `orders` may be a subset of the stored orders, provided it includes every changed order.
    """
    orders = store.read("shop_orders") if orders is None else orders
    orders_upsert = upsert_rows(
        history.get_changed_orders(orders, new_history), ["order_id"], sets=["status"]
    )
    return {
        "shop_orders": orders_upsert,
        "order_status_history": append_rows(new_history),
    }


def status_changes_from_decisions(
    store: Store, decisions: DataFrame, orders: DataFrame | None = None
) -> dict[str, Change]:
    """Convert stored status request decisions to table changes using `build_status_changes`."""
    changes = lifecycle.get_effective_changes(decisions)
    existing_history = store.read("order_status_history")
    new_history = history.with_history_ids(
        changes, existing_history, ["request_id"], no_larger_than=decisions
    )
    return build_status_changes(store, new_history, orders)
