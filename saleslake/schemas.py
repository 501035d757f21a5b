"""Declared schemas: the sales record, its Avro form, and the film-rental store tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The four fields of a sale, in record order. None is nullable and there is no key:
# identical records are separate sales.
SALES_FIELDS = ("client", "purchase_date", "product", "price")

SALES_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType(), False),
        T.StructField("purchase_date", T.StringType(), False),
        T.StructField("product", T.StringType(), False),
        T.StructField("price", T.LongType(), False),
    ]
)

# Avro record sales.Sales. The date annotation sits on a string, where Avro ignores it,
# so purchase_date stays text of any content.
SALES_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Sales",
        "namespace": "sales",
        "fields": [
            {"name": "client", "type": "string"},
            {"name": "purchase_date", "type": {"type": "string", "logicalType": "date"}},
            {"name": "product", "type": "string"},
            {"name": "price", "type": "long"},
        ],
    }
)

# The film-rental store as dumped: ids are 64-bit unless the store keeps them as INT, money is decimal.
RENTAL_SCHEMAS: dict[str, str] = {
    "category": "category_id INT, name STRING, last_update TIMESTAMP",
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language_id INT, "
        "rental_duration INT, rental_rate DECIMAL(4,2), length INT, replacement_cost DECIMAL(5,2), "
        "rating STRING, special_features ARRAY<STRING>, last_update TIMESTAMP"
    ),
    "actor": "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP",
    "film_actor": "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP",
    "film_category": "film_id BIGINT, category_id INT, last_update TIMESTAMP",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id INT, last_update TIMESTAMP",
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP, staff_id INT, last_update TIMESTAMP"
    ),
    "payment": (
        "payment_id BIGINT, customer_id BIGINT, staff_id INT, rental_id BIGINT, amount DECIMAL(5,2), "
        "payment_date TIMESTAMP, last_update TIMESTAMP"
    ),
}

# The store's customers and where they live.
CUSTOMER_SCHEMAS: dict[str, str] = {
    "store_customer": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, address_id BIGINT, "
        "active BOOLEAN, last_update TIMESTAMP"
    ),
    "address": "address_id BIGINT, address STRING, city_id BIGINT, postal_code STRING, last_update TIMESTAMP",
    "city": "city_id BIGINT, city STRING, country_id BIGINT, last_update TIMESTAMP",
}

SALES_PAGES_SCHEMA = "ds DATE, page INT, status INT, body STRING, fetched_at TIMESTAMP"
RAW_FILES_SCHEMA = "file_path STRING, ds DATE, content STRING, modified_at TIMESTAMP"
PIPELINE_RUNS_SCHEMA = (
    "run_id BIGINT, ds DATE, attempt INT, started_at TIMESTAMP, ended_at TIMESTAMP, state STRING, "
    "rows_written BIGINT, failed_pages INT"
)
