"""Parse the JSON line items of order requests and report each request's first validation error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.json import is_json, starts_with_bracket, parse_json
from stockwright.functions.refusals import any_null
from stockwright.functions.text import parse_integer

_RAW_LINES_SCHEMA = "array<struct<product_id:string,quantity:string>>"


def _parse_line(line: Column) -> Column:
    return F.struct(
        parse_integer(line["product_id"]).alias("product_id"),
        parse_integer(line["quantity"], "int").alias("quantity"),
    )


def _is_malformed(written: Column, typed: Column) -> Column:
    cast_failed = [
        written[name].isNotNull() & typed[name].isNull()
        for name in ("product_id", "quantity")
    ]
    return written.isNull() | cast_failed[0] | cast_failed[1]


def _has_missing_field(line: Column) -> Column:
    return line["product_id"].isNull() | line["quantity"].isNull()


def min_duplicate_product_id(sorted_items: Column) -> Column:
    """Return the smallest duplicate product id in `sorted_items`, or null if there is none."""
    duplicates = F.filter(
        sorted_items,
        lambda line, index: line["product_id"]
        == F.get(sorted_items, index + 1)["product_id"],
    )
    return F.get(duplicates, 0)["product_id"]


def duplicate_product_message(product_id: Column | str) -> Column:
    return F.format_string("product %s appears more than once in items", product_id)


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Check order requests (customer_id, warehouse_id, items_json) without looking at the store.

    Adds `problem` and its `message`, null for a sound request; the `line_no` or `product_id` at
    fault, where there is one; and for a sound request its `items`, sorted by product. Integers
    may be quoted, but 2.0 is not one. Other keys are ignored; a repeated key's last value counts.
    """
    items_json = F.col("items_json")
    typed = F.col("typed")
    is_nonempty_array = (
        starts_with_bracket(items_json, "[")
        & ~items_json.rlike(r"\A\s*\[\s*\]")
        & is_json(items_json)
    )
    invalid_flags = F.transform(
        typed, lambda line: _has_missing_field(line) | (line["quantity"] < 1)
    )
    parsed = (
        requests.withColumn("written", parse_json(items_json, _RAW_LINES_SCHEMA))
        .withColumn("typed", F.transform("written", _parse_line))
        .withColumns(
            {
                "by_product": F.sort_array(typed),
                "faulty_line": F.array_position(invalid_flags, True).cast("int"),
            }
        )
        .withColumn("repeated", min_duplicate_product_id(F.col("by_product")))
    )

    line_no = F.col("faulty_line")
    line = F.get(typed, line_no - 1)
    has_malformed_line = F.array_contains(
        F.zip_with("written", typed, _is_malformed), True
    )
    validation_rules = {
        "null_argument": (
            any_null("customer_id", "warehouse_id", "items_json"),
            F.lit("customer id, warehouse id and items must not be NULL"),
        ),
        "not_array": (
            ~is_nonempty_array,
            F.lit("items must be a non-empty JSON array"),
        ),
        "bad_element": (
            typed.isNull() | has_malformed_line,
            F.lit('items must be objects with integer "product_id" and "quantity"'),
        ),
        "missing_field": (
            (line_no > 0) & _has_missing_field(line),
            F.format_string('item %s must have "product_id" and "quantity"', line_no),
        ),
        "bad_quantity": (
            line_no > 0,
            F.format_string(
                "item %s: quantity must be positive, got %s", line_no, line.quantity
            ),
        ),
        "duplicate_product": (
            F.col("repeated").isNotNull(),
            duplicate_product_message("repeated"),
        ),
    }
    first_error = F.coalesce(
        *(
            F.when(
                condition,
                F.struct(F.lit(problem).alias("problem"), message.alias("message")),
            )
            for problem, (condition, message) in validation_rules.items()
        )
    )
    problem = F.col("fault.problem")
    return parsed.withColumn("fault", first_error).select(
        *requests.columns,
        "fault.*",
        F.when(problem.isin("missing_field", "bad_quantity"), line_no).alias("line_no"),
        F.when(problem == "duplicate_product", F.col("repeated")).alias("product_id"),
        F.when(problem.isNull(), F.col("by_product")).alias("items"),
    )
