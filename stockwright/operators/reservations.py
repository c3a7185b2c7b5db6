"""Allocate stock to single-product reservations on a first-come, first-served basis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.refusals import any_null, reject_when
from stockwright.operators import stock
from stockwright.operators.settlement import contested, settle
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize

_ARGUMENT_COLUMNS = [*STOCK_KEY, "quantity"]


def invalid_argument_error() -> Column:
    """Return an error if a reservation has a null argument or a quantity below 1."""
    return F.coalesce(
        reject_when(
            any_null(*_ARGUMENT_COLUMNS),
            errors.INVALID_ARGUMENT,
            "product id, warehouse id and quantity must not be NULL",
        ),
        reject_when(
            F.col("quantity") < 1,
            errors.INVALID_ARGUMENT,
            "quantity must be positive, got %s",
            "quantity",
        ),
    )


def decide_reservations(
    requests: DataFrame, stock_tables: stock.StockTables
) -> DataFrame:
    """Decide distinct requests (request_id, product_id, warehouse_id, quantity) in id order.

    A refused request takes nothing, so a later, smaller one may succeed. Beside the arguments,
    each row has `ok`, `sqlstate`, `message`, the product's `price`, the units that were
    `available_at_start`, and those `remaining` after an accepted request.
    """
    validation_error = F.coalesce(invalid_argument_error(), stock.unsaleable_error())
    enriched = stock.with_stock(
        requests.select("request_id", *_ARGUMENT_COLUMNS), stock_tables
    )
    # Stock only decreases here, so requests exceeding the initial availability skip settlement.
    is_eligible = F.col("refusal").isNull() & (
        F.col("quantity") <= stock.available_quantity()
    )
    validated = materialize(
        enriched.withColumn("refusal", validation_error).withColumn(
            "queues", is_eligible
        )
    )

    postings = contested(stock.build_reservation_postings(validated.where("queues")))
    settled = stock.with_accepted(
        validated, settle(postings, queue=["warehouse_id", "subject_id"])
    )
    remaining = F.when(F.col("accepted"), F.col("available_before") - F.col("quantity"))
    return (
        stock.with_available_before(settled, ["request_id"], no_larger_than=validated)
        .withColumn("refusal", F.coalesce("refusal", stock.insufficient_stock_error()))
        .select(
            "request_id",
            *_ARGUMENT_COLUMNS,
            F.col("accepted").alias("ok"),
            "refusal.*",
            "price",
            stock.available_quantity().alias("available_at_start"),
            remaining.alias("remaining"),
        )
    )


def reserved_units(accepted: DataFrame) -> DataFrame:
    """Return the stock movements for accepted reservations or order lines."""
    return accepted.select(*STOCK_KEY, F.col("quantity").alias("reserved_units"))
