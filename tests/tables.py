"""Helpers to write, read and compare small test tables outside Spark."""

import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stockwright.plans.statements import sql_statements
from stockwright.sources.schemas import SCHEMAS

NOON = datetime(2026, 3, 15, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<struct<sku:string,quantity:int>>": pa.list_(
        pa.struct([("sku", pa.string()), ("quantity", pa.int32())])
    ),
}

# Synthetic defaults for required columns that a test does not set.
_DEFAULTS = {
    "categories": {"name": "Tools", "created_at": NOON},
    "warehouses": {
        "code": "WH1",
        "name": "Depot",
        "city": "Town",
        "country_code": "NL",
        "is_active": True,
        "created_at": NOON,
    },
    "products": {
        "category_id": 1,
        "sku": "SKU-1",
        "name": "Thing",
        "price": "10.00",
        "is_active": True,
        "created_at": NOON,
    },
    "customers": {
        "email": "someone@example.com",
        "first_name": "Some",
        "last_name": "One",
        "created_at": NOON,
    },
    "inventory": {"warehouse_id": 1, "quantity_on_hand": 0, "quantity_reserved": 0},
    "shop_orders": {
        "customer_id": 1,
        "warehouse_id": 1,
        "status": "pending",
        "total_amount": "0.00",
        "created_at": NOON,
    },
    "order_items": {"quantity": 1, "unit_price": "1.00"},
    "order_status_history": {"changed_at": NOON},
    "stock_requests": {"requested_at": NOON},
    "status_requests": {"requested_at": NOON},
    "api_requests": {"requested_at": NOON},
    "import_rows": {},
}


def build_arrow_table(table, rows):
    """Build an Arrow table from dicts. The first column defaults to the 1-based row number."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    records = [
        {schema.names[0]: n} | _DEFAULTS[table] | row for n, row in enumerate(rows, 1)
    ]
    for field in schema:
        if pa.types.is_decimal(field.type):
            for row in records:
                row[field.name] = Decimal(row[field.name])
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, skip=None, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS.keys() - {skip}:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir):
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def run_reference_sql(job_name, data_dir):
    """Run a job's reference SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql_statements()[job_name])
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_dicts(frame):
    """Collect a DataFrame as dicts, with timestamps normalized to UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in frame.toArrow().to_pylist()
    ]


def tuples(frame, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(frame, expected):
    """Assert that the DataFrame's rows match the expected tuples or dicts, ignoring row order."""
    expected_rows = [
        tuple(
            map(
                _normalize_value,
                (row[name] for name in frame.columns) if isinstance(row, dict) else row,
            )
        )
        for row in expected
    ]
    actual_rows = tuples(frame)
    expected_rows = sorted(expected_rows, key=_sort_key)
    if len(actual_rows) == len(expected_rows) and all(
        map(_is_close, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows for {len(expected_rows)} expected in {frame.columns}\n"
        f"surplus: {list(unexpected)[:4]}\nmissing: {list(missing)[:4]}"
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(found, wanted):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(found, wanted, strict=True)
    )
