"""Generate a reproducible, consistent store dataset of any size for load and performance testing.

Every random value is a hash of the seed, a row number and a salt, so it is independent of
partitioning and cluster. Order timestamps increase with the row number and prices are derived from
the product id alone, so orders and order lines need no sort and no join with each other.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import from_cents
from stockwright.functions.statuses import (
    CANCELLED,
    DELIVERED,
    PAID,
    PENDING,
    SHIPPED,
    is_open,
)
from stockwright.functions.times import AS_OF, epoch_micros, timestamp_literal
from stockwright.operators.history import creation_rows
from stockwright.operators.identity import get_max_ids
from stockwright.operators.ordered import with_window_columns, position
from stockwright.operators.roster import IndexedTable
from stockwright.operators.stock import reserve_open_demand
from stockwright.sources.scratch import materialize

FIRST_SIGN_UP_AT = datetime(2023, 1, 1, tzinfo=UTC)
FIRST_ORDER_AT = datetime(2024, 1, 1, tzinfo=UTC)
# Orders from this cutoff on are still in progress; older ones are cancelled at CANCELLATION_RATE.
RECENT_FROM = AS_OF - timedelta(days=14)
CANCELLATION_RATE = 0.05

MIN_SIZE = 10
ORDERS_PER_CUSTOMER = 10
MAX_LINES = 4
_ROWS_PER_TASK = 2_000_000
_IDS = ("product_id", "customer_id", "order_id", "order_item_id", "history_id")

# Word lists for synthetic product and customer names.
_MATERIALS = ("Bamboo", "Canvas", "Copper", "Felt", "Granite", "Linen", "Oak", "Wicker")
_GOODS = (
    "Basket",
    "Bench",
    "Bowl",
    "Clock",
    "Coaster",
    "Planter",
    "Shelf",
    "Stool",
    "Tray",
)
_FIRST_NAMES = (
    "Ada",
    "Bo",
    "Cleo",
    "Dara",
    "Émile",
    "Farah",
    "Gus",
    "Hana",
    "Ivo",
    "Jun",
)


@dataclass(frozen=True)
class DataGenerator:
    """Generates `size` products, `size` customers and ten orders per customer."""

    spark: SparkSession
    size: int
    seed: int

    def tables(
        self, categories: DataFrame, warehouses: DataFrame
    ) -> dict[str, DataFrame]:
        """Generate the six store tables for the given categories and warehouses."""
        category_lookup = IndexedTable(categories.select("category_id"))
        warehouse_lookup = IndexedTable(warehouses.select("warehouse_id"))
        if not category_lookup.size or not warehouse_lookup.size:
            raise errors.RequestRejectedError(
                errors.INVALID_ARGUMENT,
                "at least one category and one warehouse are needed",
            )

        products = self._products()
        orders = warehouse_lookup.pick(
            self._orders(), self._below(warehouse_lookup.size, "warehouse", "order_id")
        )
        inventory = warehouse_lookup.repeat(products.select("product_id")).withColumns(
            {
                "quantity_on_hand": self._below(
                    500, "stock", "product_id", "warehouse_id"
                ),
                "quantity_reserved": F.lit(0),
            }
        )
        open_orders = orders.where(is_open())
        return {
            "products": category_lookup.pick(
                products, self._below(category_lookup.size, "category", "product_id")
            ),
            "customers": self._customers(),
            "inventory": reserve_open_demand(
                inventory, open_orders, self._lines(open_orders)
            ),
            "shop_orders": orders,
            "order_items": self._lines(orders),
            "order_status_history": creation_rows(orders, F.col("order_id")),
        }

    def additions(self, existing_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Generate the same rows as `tables`, with ids, SKUs and emails that are safe to append.

        Each id sequence continues without gaps from the maximum that any table holds or references.
        """
        new_tables = self.tables(
            existing_tables["categories"], existing_tables["warehouses"]
        )
        id_columns = [
            (df, name)
            for df in existing_tables.values()
            for name in _IDS
            if name in df.columns
        ]
        max_ids = get_max_ids(
            *(df.select(name) for df, name in id_columns), default=None
        )
        offsets = dict.fromkeys(_IDS, 0) | dict(
            sorted(
                (name, max_id)
                for (_, name), max_id in zip(id_columns, max_ids)
                if max_id is not None
            )
        )
        # Find a prefix number that no existing SKU or email uses.
        prefix_number = abs(offsets["product_id"])
        while not (
            existing_tables["products"]
            .where(F.col("sku").startswith(f"S{prefix_number}-"))
            .isEmpty()
            and existing_tables["customers"]
            .where(F.lower("email").startswith(f"s{prefix_number}."))
            .isEmpty()
        ):
            prefix_number += 1
        lines = materialize(
            new_tables["order_items"].withColumnRenamed("order_item_id", "slot")
        )
        new_tables |= {
            "products": _add_prefix(
                new_tables["products"], "sku", f"S{prefix_number}-"
            ),
            "customers": _add_prefix(
                new_tables["customers"], "email", f"s{prefix_number}."
            ),
            "order_items": with_window_columns(
                lines, [], ["slot"], order_item_id=position()
            ),
        }
        return {
            table_name: df.withColumns(
                {c: F.col(c) + offsets[c] for c in _IDS if c in df.columns}
            )
            for table_name, df in new_tables.items()
        }

    def _uniform(self, salt: str, *keys: Column | str) -> Column:
        """Return a uniform value in [0, 1), determined by the seed, salt and keys."""
        hashed = F.xxhash64(F.lit(self.seed).cast("long"), F.lit(salt), *keys)
        return F.shiftrightunsigned(hashed, 11) / float(2**53)

    def _below(self, upper_bound: int, salt: str, *keys: Column | str) -> Column:
        return F.floor(self._uniform(salt, *keys) * upper_bound)

    def _one_of(self, choices: tuple[str, ...], salt: str, key: str) -> Column:
        return F.get(
            F.lit(list(choices)), self._below(len(choices), salt, key).cast("int")
        )

    def _ids(self, id_column: str, num_rows: int) -> DataFrame:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
        )
        return self.spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(
            id_column
        )

    def _price_in_cents(self, product_id: Column | str) -> Column:
        sample = self._uniform("price", product_id)
        return F.floor(490 + 49_500 * sample * sample + 0.5)

    def _products(self) -> DataFrame:
        product_id = F.col("product_id")
        material = self._one_of(_MATERIALS, "material", "product_id")
        product_type = self._one_of(_GOODS, "good", "product_id")
        return self._ids("product_id", self.size).withColumns(
            {
                "sku": F.format_string("GEN-%06d", product_id),
                "name": F.concat_ws(" ", material, product_type, product_id),
                "description": F.lit(None).cast("string"),
                "price": from_cents(self._price_in_cents(product_id)),
                "is_active": F.lit(True),
                "created_at": timestamp_literal(FIRST_SIGN_UP_AT),
            }
        )

    def _customers(self) -> DataFrame:
        signed_up_at = _interpolate_timestamp(
            FIRST_SIGN_UP_AT, FIRST_ORDER_AT, self._uniform("sign-up", "customer_id")
        )
        return self._ids("customer_id", self.size).withColumns(
            {
                "email": F.format_string("customer%06d@example.com", "customer_id"),
                "first_name": self._one_of(_FIRST_NAMES, "name", "customer_id"),
                "last_name": F.lit("Example"),
                "created_at": signed_up_at,
            }
        )

    def _orders(self) -> DataFrame:
        num_orders = ORDERS_PER_CUSTOMER * self.size
        # Split the period into equal intervals, one per order, and add jitter within each.
        elapsed_fraction = (
            F.col("order_id") - 1 + self._uniform("time", "order_id")
        ) / num_orders
        customer_id = 1 + F.floor(self.size * self._uniform("buyer", "order_id") ** 1.5)
        status = (
            F.when(
                F.col("created_at") >= timestamp_literal(RECENT_FROM),
                self._one_of((PENDING, PAID, SHIPPED), "status", "order_id"),
            )
            .when(self._uniform("status", "order_id") < CANCELLATION_RATE, CANCELLED)
            .otherwise(DELIVERED)
        )
        total_cents = sum(
            F.when(
                F.col("line_count") > line_index, self._quantity(line_index)
            ).otherwise(0)
            * self._price_in_cents(self._product(line_index))
            for line_index in map(F.lit, range(MAX_LINES))
        )
        return (
            self._ids("order_id", num_orders)
            .withColumns(
                {
                    "created_at": _interpolate_timestamp(
                        FIRST_ORDER_AT, AS_OF, elapsed_fraction
                    ),
                    "line_count": (
                        1 + self._below(MAX_LINES, "lines", "order_id")
                    ).cast("int"),
                    "customer_id": customer_id,
                }
            )
            .withColumns({"status": status, "total_amount": from_cents(total_cents)})
        )

    def _lines(self, orders: DataFrame) -> DataFrame:
        line_index = F.col("index")
        line_indexes = F.sequence(F.lit(0), F.col("line_count") - 1)
        return (
            orders.select("order_id", F.explode(line_indexes).alias("index"))
            .withColumn("product_id", self._product(line_index))
            .select(
                ((F.col("order_id") - 1) * MAX_LINES + line_index + 1).alias(
                    "order_item_id"
                ),
                "order_id",
                "product_id",
                self._quantity(line_index).alias("quantity"),
                from_cents(self._price_in_cents("product_id")).alias("unit_price"),
            )
        )

    def _product(self, line_index: Column) -> Column:
        # The strides add up to less than the product count, so an order never repeats a product.
        stride = 1 + self._below((self.size - 1) // (MAX_LINES - 1), "step", "order_id")
        return (
            1
            + (self._below(self.size, "product", "order_id") + line_index * stride)
            % self.size
        )

    def _quantity(self, line_index: Column) -> Column:
        return (
            1 + F.floor(4 * self._uniform("quantity", "order_id", line_index) ** 3)
        ).cast("int")


def _add_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    return df.withColumn(column, F.concat(F.lit(prefix), column))


def _interpolate_timestamp(start: datetime, end: datetime, fraction: Column) -> Column:
    """Linearly interpolate a timestamp in [`start`, `end`) at the given `fraction`."""
    span_micros = epoch_micros(end) - epoch_micros(start)
    offset_micros = F.least(F.floor(fraction * span_micros), F.lit(span_micros - 1))
    return F.timestamp_micros(epoch_micros(start) + offset_micros)
