"""Small in-memory tables for tests (all names, addresses and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from martworks.sources.tables import SalesTables

MANDATORY = ["customer_id", "store_id", "product_name", "sales_date", "sales_person_id", "price", "quantity", "total_cost"]

FILES_SCHEMA = "path string, file_name string, size_bytes bigint, modified_at timestamp, header array<string>"
LINES_SCHEMA = (
    "path string, line_no int, customer_id string, store_id string, product_name string, sales_date string, "
    "sales_person_id string, price string, quantity string, total_cost string, payment_mode string, coupon string"
)
SHOPPERS_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, address string, pincode string, "
    "phone_number string, customer_joining_date date"
)
SHOPS_SCHEMA = "id bigint, address string, store_pincode string, store_manager_name string, store_opening_date date, reviews string"
SELLERS_SCHEMA = (
    "id bigint, first_name string, last_name string, manager_id bigint, is_manager string, address string, "
    "pincode string, joining_date date"
)
PRODUCTS_SCHEMA = (
    "id bigint, name string, current_price decimal(10,2), old_price decimal(10,2), created_date timestamp, "
    "updated_date timestamp, expiry_date date"
)
LEDGER_SCHEMA = (
    "id bigint, file_name string, file_location string, created_date timestamp, updated_date timestamp, status string"
)

T0 = dt.datetime(2023, 5, 1, 10, 0, 0)


def file_row(path, header=MANDATORY, size=100, modified_at=T0):
    return (path, path.rsplit("/", 1)[-1], size, modified_at, header)


def line(path, line_no, customer_id, store_id, sales_date, sales_person_id, total_cost, product="Soap", price="1.00",
         quantity="1", payment_mode=None, coupon=None):
    return (path, line_no, customer_id, store_id, product, sales_date, sales_person_id, price, quantity, total_cost,
            payment_mode, coupon)


def default_dims(spark):
    shoppers = spark.createDataFrame(
        [
            (1, "Ana", "Ray", "1 Elm Road", "100001", "9000000001", dt.date(2022, 1, 5)),
            (2, "Bo", None, "2 Oak Road", "100002", "9000000002", dt.date(2023, 3, 9)),
        ],
        SHOPPERS_SCHEMA,
    )
    shops = spark.createDataFrame(
        [
            (121, "10 Store Street", "200001", "Mira", dt.date(2020, 1, 1), None),
            (122, "11 Store Street", "200002", "Kai", dt.date(2020, 1, 1), None),
            (124, "12 Store Street", "200003", "Lu", dt.date(2020, 1, 1), None),
        ],
        SHOPS_SCHEMA,
    )
    sellers = spark.createDataFrame(
        [
            (1, "Sam", "One", None, "Y", "5 Pine Way", "300001", dt.date(2019, 1, 1)),
            (2, "Tia", "Two", 1, "N", "6 Pine Way", "300002", dt.date(2019, 1, 1)),
            (3, "Uma", "Three", 1, "N", "7 Pine Way", "300003", dt.date(2019, 1, 1)),
            (4, "Vic", "Four", 1, "N", "8 Pine Way", "300004", dt.date(2019, 1, 1)),
        ],
        SELLERS_SCHEMA,
    )
    products = spark.createDataFrame(
        [(1, "Soap", Decimal("1.00"), Decimal("0.90"), T0, None, None)], PRODUCTS_SCHEMA
    )
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    return shoppers, shops, sellers, products, ledger


def tables(spark, files, lines, dims=None):
    shoppers, shops, sellers, products, ledger = dims or default_dims(spark)
    return SalesTables(
        landing_files=spark.createDataFrame(files, FILES_SCHEMA),
        landed_sales=spark.createDataFrame(lines, LINES_SCHEMA),
        shoppers=shoppers,
        shops=shops,
        sellers=sellers,
        products=products,
        load_audit=ledger,
    )
