"""Test checked updates and constraint enforcement against a row-by-row Python reference."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stockwright.errors import RequestRejectedError
from stockwright.plans.audits.rules import audit_summary
from stockwright.plans.maintenance.updates import (
    apply_checked_updates,
    enforce_store_constraints,
)
from stockwright.shop import Shop
from stockwright.sources.schemas import STORE_SCHEMAS
from stockwright.sources.store import Store
from tests.sequential import STATUSES
from tests.tables import assert_same_rows, read_tables, tuples

PARENT_TABLES = {
    "category_id": "categories",
    "customer_id": "customers",
    "order_id": "shop_orders",
    "product_id": "products",
    "warehouse_id": "warehouses",
}
FORMAT_PATTERNS = {
    "email": r"[^@\s]+@[^@\s]+\.[^@\s]+",
    "sku": "[A-Z0-9]+(-[A-Z0-9]+)*",
    "code": "[A-Z0-9]{2,10}",
    "country_code": "[A-Z]{2}",
}
UNIQUE_KEYS = {
    "categories": ("name_key", lambda row: row["name"].lower()),
    "warehouses": ("code_key", lambda row: row["code"]),
    "products": ("sku_key", lambda row: row["sku"]),
    "customers": ("email_key", lambda row: row["email"].lower()),
    "order_items": (
        "order_product_key",
        lambda row: (row["order_id"], row["product_id"]),
    ),
}


def get_row_key(table, row):
    return (
        table,
        next(iter(row.values())),
        row["warehouse_id"] if table == "inventory" else 0,
    )


def get_available_quantity(row):
    return row.get("quantity_on_hand", 0) - row.get("quantity_reserved", 0)


def find_constraint_violations(row):
    checks = {}
    for column, value in row.items():
        if column in FORMAT_PATTERNS:
            checks[f"{column}_format"] = re.fullmatch(
                FORMAT_PATTERNS[column], value, re.ASCII
            )
        elif column.endswith("name"):
            checks[f"{column}_not_blank"] = value.strip(" ")
        elif column.startswith("quantity_") or isinstance(value, Decimal):
            checks[f"{column.removeprefix('quantity_')}_non_negative"] = value >= 0
    checks |= {
        "reserved_within_on_hand": get_available_quantity(row) >= 0,
        "quantity_positive": row.get("quantity", 1) > 0,
        "status_valid": row.get("status", "paid") in STATUSES,
        "status_changed": row.get("old_status") != row.get("new_status", ""),
    }
    return sorted(rule for rule, passed in checks.items() if not passed)


def collect_parent_ids(tables):
    return {
        column: {row[column] for row in tables.get(parent, [])}
        for column, parent in PARENT_TABLES.items()
    }


def find_foreign_key_violations(table, row, parent_ids):
    return [
        fk
        for fk in PARENT_TABLES
        if fk in row and PARENT_TABLES[fk] != table and row[fk] not in parent_ids[fk]
    ]


def test_constraint_enforcement_matches_inserts_into_empty_store(
    spark, data_dir, output_dir
):
    input_tables = read_tables(data_dir)
    valid_tables = {}
    expected = []
    for table in STORE_SCHEMAS:
        key_name, get_unique_key = UNIQUE_KEYS.get(table, (None, id))
        valid_tables[table], seen_keys, input_ids, valid_ids = (
            [],
            set(),
            collect_parent_ids(input_tables),
            collect_parent_ids(valid_tables),
        )
        for row in sorted(input_tables[table], key=lambda row: get_row_key(table, row)):
            line_total = row.get("quantity", 0) * row.get("unit_price", 0)
            violations = [("22003", None)] * (abs(line_total) >= 10**10)
            violations += [("23514", rule) for rule in find_constraint_violations(row)]
            violations += [("23505", key_name)] * (get_unique_key(row) in seen_keys)
            violations += [
                ("23503", f"{column}_fkey")
                for column in find_foreign_key_violations(table, row, valid_ids)
            ]
            for sqlstate, rule in violations[:1]:
                constraint_name = rule and f"{table.removeprefix('shop_')}_{rule}"
                cascaded = sqlstate == "23503" and not find_foreign_key_violations(
                    table, row, input_ids
                )
                expected.append(
                    (*get_row_key(table, row), sqlstate, constraint_name, cascaded)
                )
            if not violations:
                valid_tables[table].append(row)
                seen_keys.add(get_unique_key(row))

    assert_same_rows(enforce_store_constraints(spark, data_dir, output_dir), expected)
    store = Store(spark, output_dir)
    for table, rows in valid_tables.items():
        assert_same_rows(store.read(table), rows)
        assert store.read(f"{table}_rejects").count() == len(input_tables[table]) - len(
            rows
        )


def test_constraint_enforcement_passes_audits_and_is_idempotent(
    spark, messy_dir, output_dir
):
    enforce_store_constraints(spark, messy_dir, output_dir)
    assert audit_summary(spark, output_dir).where("violating_rows > 0").isEmpty()
    assert enforce_store_constraints(spark, messy_dir, output_dir).isEmpty()


def test_checked_updates_are_validated_per_row_and_applied_once(
    spark, data_dir, output_dir
):
    tables = read_tables(data_dir)
    expected = []
    min_id_by_name = {}
    parent_ids = collect_parent_ids(tables)
    canonical_category_ids = {
        row["category_id"]: min_id_by_name.setdefault(
            row["name"].lower(), row["category_id"]
        )
        for row in sorted(tables["categories"], key=lambda row: row["category_id"])
    }

    def increase_price(price):
        return (price * Decimal("1.05")).quantize(price, ROUND_HALF_UP)

    def is_unpaid(row):
        return row["status"] in ("pending", "cancelled")

    updates = [
        ("products", lambda row: row["is_active"], "price", increase_price),
        ("products", bool, "category_id", canonical_category_ids.get),
        ("customers", bool, "email", lambda email: email.strip(" ").lower()),
        ("inventory", bool, "quantity_on_hand", lambda quantity: quantity - 1),
        ("inventory", bool, "quantity_available", lambda _: 0),
        ("shop_orders", is_unpaid, "status", lambda _: "cancelled"),
    ]
    for update_number, (table, predicate, column, transform) in enumerate(updates, 1):
        matched_rows = filter(predicate, tables[table])
        edits = [
            (row, row | {column: transform(row.get(column))}) for row in matched_rows
        ]
        get_unique_key = UNIQUE_KEYS.get(table, (None, id))[1]
        row_keys_by_unique_key = defaultdict(set)
        for row, version in [*zip(tables[table], tables[table]), *edits]:
            row_keys_by_unique_key[get_unique_key(version)].add(get_row_key(table, row))
        for row, proposed in edits:
            violations = {
                "428C9": column not in row,
                "22003": column == "price" and abs(proposed[column]) >= 10**10,
                "23502": proposed[column] is None,
                "23514": find_constraint_violations(proposed),
                "23505": len(row_keys_by_unique_key[get_unique_key(proposed)]) > 1,
                "23503": find_foreign_key_violations(table, proposed, parent_ids),
            }
            sqlstate = next(filter(violations.get, violations), None)
            changed = not sqlstate and proposed != row
            row.update({} if sqlstate else proposed)
            value = str(row.get(column, get_available_quantity(row)))
            expected.append(
                (update_number, *get_row_key(table, row), sqlstate, changed, value)
            )

    for _ in range(2):
        assert_same_rows(apply_checked_updates(spark, data_dir, output_dir), expected)
    store = Store(spark, output_dir)
    for table in ("products", "customers", "inventory", "shop_orders"):
        assert_same_rows(store.read(table), tables[table])
    last_id = max(row["history_id"] for row in tables["order_status_history"])
    cancelled_ids = sorted(row[2] for row in expected if row[0] == 6 and row[-2])
    assert_same_rows(
        store.read("order_status_history")
        .where(F.col("history_id") > last_id)
        .drop("changed_at"),
        [
            (n, order_id, "pending", "cancelled")
            for n, order_id in enumerate(cancelled_ids, last_id + 1)
        ],
    )


@pytest.fixture
def shop(spark, make_store):
    tables = {
        "categories": [{}],
        "warehouses": [{}, {"code": "WH2"}],
        "customers": [{"email": "a@example.com"}, {"email": "b@example.com"}],
        "products": [{}],
        "inventory": [{"quantity_on_hand": 5, "quantity_reserved": 2}],
        "shop_orders": [{}, {"status": "paid"}],
    }
    return Shop(spark, make_store(**tables))


@pytest.mark.parametrize(
    ("table", "condition", "values", "sqlstate"),
    [
        ("products", "true", {"product_id": 9}, "428C9"),
        ("products", "true", {"price": "cheap"}, "22P02"),
        ("inventory", "true", {"quantity_on_hand": 2**31}, "22003"),
        ("products", "true", {"name": None}, "23502"),
        ("inventory", "true", {"quantity_on_hand": 1}, "23514"),
        ("customers", "customer_id = 2", {"email": "A@example.com"}, "23505"),
        ("shop_orders", "true", {"warehouse_id": 3}, "23503"),
    ],
)
def test_rejected_update_leaves_store_unchanged(
    shop, table, condition, values, sqlstate
):
    with pytest.raises(RequestRejectedError, match=sqlstate):
        shop.update(table, condition, **values)
    assert shop.store.location == shop.store.data_dir


def test_history_records_only_actual_status_changes(shop):
    assert shop.update("shop_orders", "true", total_amount=F.col("order_id") * 2) == 2
    assert shop.update("shop_orders", "true", status="paid") == 2
    assert tuples(shop.store.read("shop_orders"), "total_amount") == [(2,), (4,)]
    history_df = shop.store.read("order_status_history").drop("changed_at")
    assert tuples(history_df) == [(1, 1, "pending", "paid")]


def test_stock_can_move_to_another_warehouse(shop):
    shop.update("inventory", "true", warehouse_id=2)
    assert tuples(shop.store.read("inventory")) == [(1, 2, 5, 2)]
