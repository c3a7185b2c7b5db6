"""Fuzz tests that compare parsing of thousands of mutated strings against Python's parsers.

All inputs are synthetic and intentionally corrupted.
"""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from stockwright.functions.times import epoch_micros, parse_timestamp
from stockwright.plans.loading.ingest import ingest_products
from stockwright.plans.serving.orders import validate_order_payloads
from stockwright.plans.web.api import validate_api_requests
from tests.sequential import parse_order_payload
from tests.sequential_web import REQUEST_ERROR_CODES, SequentialWeb
from tests.tables import assert_same_rows

JSON_CHARS = "[]{}\",:\\'-+.e019 \t\n\r\x0b\x00\xa0/#é😀"
JSON_FRAGMENTS = [*JSON_CHARS, "null", "true", "NaN", "\\u0031", "/**/"]


def damaged(seed_texts, fragments, count):
    """Yield `count` strings, each with up to three random insertions, replacements or deletions."""
    rng = random.Random(11)
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 0, 1, 1, 3])
            text = text[:start] + rng.choice([*fragments, ""]) + text[end:]
        yield text


def test_order_payload_validation_matches_reference(spark, make_store):
    payloads = [
        '[{"product_id":1,"quantity":1}]',
        '[{"product_id":"10","quantity":2},{"quantity":10,"product_id":1,"note":["a",{"b":1.5}]}]',
        "[ {} , 1 ]",
    ]
    requests = [
        {"kind": "order", "customer_id": 1, "warehouse_id": 1, "items_json": text}
        for text in damaged(payloads, JSON_FRAGMENTS, 20_000)
    ]
    expected = [
        (row_id, *parse_order_payload(row)[:3])
        for row_id, row in enumerate(requests, 1)
    ]
    assert_same_rows(
        validate_order_payloads(spark, make_store(stock_requests=requests)), expected
    )


def test_api_request_validation_matches_reference(spark, make_store):
    bodies = {
        "/api/inventory/reserve": '{"productId":10,"warehouseId":"2","quantity":0,"quantity":3}',
        "/api/orders": '{"customerId":1,"warehouseId":2,"items":[{"productId":"3","quantity":4}]}',
    }
    requests = [
        {"http_method": "POST", "url_path": path, "body": text}
        for path, body in bodies.items()
        for text in damaged([body], JSON_FRAGMENTS, 8000)
    ]
    urls = [
        "/api/customers/12/orders?",
        "/api/products/12/availability?warehouseId=10",
        "/api/reports/best-selling?start=2024-02-29&end=2026-10-31&limit=10",
    ]
    for url in damaged(urls, "0139&=/-+ \n١", 8000):
        path, _, query = url.partition("?")
        requests.append({"http_method": "GET", "url_path": path, "url_query": query})
    store_dir = make_store(api_requests=requests)
    expected = [
        row if row["error_code"] in REQUEST_ERROR_CODES else row | {"error_code": None}
        for row in SequentialWeb(store_dir).serve()
    ]
    assert_same_rows(validate_api_requests(spark, store_dir), expected)


def test_timestamp_parsing_matches_reference(spark):
    def parse_with_python(text):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-](0\d|1[0-5])", text, re.ASCII
        ):
            try:
                return epoch_micros(
                    datetime.strptime(text + "00", "%Y-%m-%d %H:%M:%S%z")
                )
            except ValueError:
                return None

    timestamps = [
        "2024-02-29 23:59:59+15",
        "1582-10-10 00:00:00-01",
        "0001-01-01 02:30:00+03",
    ]
    texts = set(damaged(timestamps, "0123469+-: T\n", 5000))
    raw_df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = raw_df.select("text", F.unix_micros(parse_timestamp(F.col("text"))))
    assert_same_rows(parsed_df, [(text, parse_with_python(text)) for text in texts])


def test_price_parsing_matches_reference(spark, make_store):
    def parse_with_python(text):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return "22P02", None
        if abs(Decimal(text)) > 10**11:
            return "22003", None
        price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(price) >= 10**10:
            return "22003", None
        return ("23514", None) if price < 0 else (None, price)

    prices = [
        "12.345",
        "-0.004",
        "9999999999.994",
        "0" * 45 + "1.5",
        "1.004" + "9" * 45,
    ]
    texts = list(damaged(prices, "0459.-+e, ", 3000))
    base_row = {"entity": "product", "name": "Thing", "category": "Tools"}
    rows = [
        base_row | {"sku": f"SKU-{n}", "price": text} for n, text in enumerate(texts)
    ]
    ingested_df = ingest_products(spark, make_store(categories=[{}], import_rows=rows))
    expected = [
        (row_id, *parse_with_python(text)) for row_id, text in enumerate(texts, 1)
    ]
    assert_same_rows(ingested_df.select("row_id", "sqlstate", "price"), expected)
