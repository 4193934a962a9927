"""Declared schemas of the store tables and of the order-job inputs.

Money is ``decimal(10,2)``, keys are ``bigint``, counts are ``int`` and
timestamps carry no time zone. Reading with these schemas (instead of
inferring) keeps every job's types stable and lets Spark prune columns at
the Parquet scan.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
# Largest value a decimal(10,2) money column can hold.
MONEY_MAX = "99999999.99"


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("price", MONEY),
        ("stock", IntegerType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("customer_address", StringType()),
        ("email_registration_date", TimestampNTZType()),
    ),
    "purchase_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", DateType()),
        ("total_amount", MONEY),
        ("shipping_address", StringType()),
    ),
    "order_details": _schema(
        ("order_detail_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("subtotal", MONEY),
    ),
    "order_requests": _schema(
        ("request_id", LongType()),
        ("customer_id", LongType()),
        ("shipping_address", StringType()),
        ("basket", StringType()),
        ("received_at", TimestampNTZType()),
    ),
    "quantity_changes": _schema(
        ("change_id", LongType()),
        ("order_detail_id", LongType()),
        ("new_quantity", IntegerType()),
        ("changed_at", TimestampNTZType()),
    ),
    "line_events": _schema(
        ("order_detail_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("subtotal", MONEY),
        ("event_time", TimestampNTZType()),
        ("ingested_at", TimestampNTZType()),
    ),
    "customer_signups": _schema(
        ("signup_id", LongType()),
        ("customer_name", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("customer_address", StringType()),
        ("signed_up_at", TimestampNTZType()),
    ),
    "removals": _schema(
        ("removal_id", LongType()),
        ("customer_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("requested_at", TimestampNTZType()),
    ),
}

STORE_TABLES = ("customers", "products", "purchase_orders", "order_details")

# Each store table's own id: its first column.
ROW_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "purchase_orders": "order_id",
    "order_details": "order_detail_id",
}

# Tables whose rows sharing an id are exact copies of each other. For these,
# "keep exact repeats once" is the same as keeping one row per id, which lets
# the deduplicating shuffle hash a single key column.
COPIES_SHARE_ID = {
    "purchase_orders": "order_id",
    "order_details": "order_detail_id",
    "line_events": "order_detail_id",
}

# Declared text lengths, in characters.
TEXT_LIMITS = {
    "customers": (("customer_name", 100), ("phone", 15), ("email", 100), ("customer_address", 150)),
    "products": (("product_name", 100), ("category", 100)),
    "purchase_orders": (("shipping_address", 150),),
}

# Columns that must not be null (besides the ids).
REQUIRED = {
    "customers": ("customer_name", "phone", "email"),
    "products": ("product_name", "category", "price", "stock"),
    "purchase_orders": ("total_amount", "shipping_address"),
    "order_details": ("quantity", "subtotal"),
}

# Columns that must be at least zero.
NON_NEGATIVE = {
    "products": ("price", "stock"),
    "purchase_orders": ("total_amount",),
    "order_details": ("quantity", "subtotal"),
}
