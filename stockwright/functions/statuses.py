"""Order statuses and the transitions between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PENDING, PAID, SHIPPED, DELIVERED, CANCELLED = STATUSES

# Open orders reserve stock; sold orders count as sales; dispatched orders have left the warehouse.
OPEN = (PENDING, PAID)
SOLD = (PAID, SHIPPED, DELIVERED)
DISPATCHED = (SHIPPED, DELIVERED)

# Allowed next statuses for each status. Delivered and cancelled are terminal.
STATUS_TRANSITIONS = {
    PENDING: (PAID, CANCELLED),
    PAID: (SHIPPED, CANCELLED),
    SHIPPED: (DELIVERED,),
}


def status_in(column: str, statuses: tuple[str, ...]) -> Column:
    """Check for an exact match in `statuses`. A null status returns false rather than null."""
    return F.col(column).isNotNull() & F.col(column).isin(*statuses)


def is_open(column: str = "status") -> Column:
    return status_in(column, OPEN)


def is_sold(column: str = "status") -> Column:
    return status_in(column, SOLD)


def is_valid_transition(old_col: str, new_col: str) -> Column:
    is_allowed = F.lit(False)
    for status, next_statuses in STATUS_TRANSITIONS.items():
        is_allowed |= status_in(old_col, (status,)) & status_in(new_col, next_statuses)
    return is_allowed


def stock_movement(old_col: str, new_col: str) -> Column:
    """Return the stock movement for a status change: 'reserve', 'ship', 'release' or null."""
    is_closing = is_open(old_col) & ~is_open(new_col)
    return (
        F.when(~is_open(old_col) & is_open(new_col), "reserve")
        .when(is_closing & status_in(new_col, DISPATCHED), "ship")
        .when(is_closing, "release")
    )
