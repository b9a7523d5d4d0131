"""Fixed names and constants of the sales file contract and the marts."""

from decimal import Decimal

from pyspark.sql import types as T

# The eight column names every sales file header must hold, in the standard order.
MANDATORY_COLUMNS = (
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
)

# Identity of one landed line: the object it sits in and its line number.
LINE_KEY = ("path", "line_no")

# Share of a store's monthly sales paid to its top seller.
INCENTIVE_RATE = Decimal("0.01")

# File verdicts of the landing gate.
ACCEPTED = "accepted"
WRONG_FORMAT = "wrong_format"
MISSING_COLUMNS = "missing_columns"

# Suffix a landed object needs to be read as CSV (compared case-sensitively).
CSV_SUFFIX = ".csv"

MONEY = T.DecimalType(18, 2)
WIDE_MONEY = T.DecimalType(28, 2)

# Typed sales fact produced by conforming landed lines.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_cost", MONEY),
        T.StructField("additional_columns", T.StringType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Manifest of landed objects: one row per object in the landing area.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_location", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

# Ledger status codes: started (or failed) and finished.
STATUS_STARTED = "A"
STATUS_FINISHED = "I"
