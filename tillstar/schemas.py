"""Explicit schemas for the input feeds and stored tables. Schemas are never inferred from CSV."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Order columns, listed by their position in landing files.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "store_id",
    "channel",
    "quantity",
    "unit_price",
    "order_date",
)
ID_COLUMNS = ("order_id", "customer_id", "product_id", "store_id")
PARTITION_COLUMNS = ("landing_date", "landing_channel")

_RAW_ORDER_FIELDS = dict.fromkeys(ORDER_COLUMNS, TEXT)
_VALIDITY_FIELDS = {"valid_from": DATE, "valid_to": DATE, "is_current": INT}

RAW_ORDER_SCHEMA = _schema(**_RAW_ORDER_FIELDS)
QUARANTINE_SCHEMA = _schema(**_RAW_ORDER_FIELDS, source_file=TEXT)

FEED_SCHEMAS = {
    "raw_orders": _schema(**_RAW_ORDER_FIELDS, landing_date=DATE, landing_channel=TEXT),
    "landing_files": _schema(file_path=TEXT, file_text=TEXT),
    "order_corrections": _schema(
        correction_id=LONG, change_type=TEXT, sent_at=TIME, **_RAW_ORDER_FIELDS
    ),
    "customer_updates": _schema(
        update_id=LONG,
        customer_id=TEXT,
        change_type=TEXT,
        changed_at=TIME,
        received_at=TIME,
        customer_name=TEXT,
        email=TEXT,
        card_no=TEXT,
        city=TEXT,
    ),
    "loyalty_periods": _schema(
        period_id=LONG, customer_id=TEXT, tier=TEXT, **_VALIDITY_FIELDS
    ),
    "account_merges": _schema(
        merge_id=LONG, from_customer_id=TEXT, into_customer_id=TEXT, merged_at=TIME
    ),
    "product_catalog": _schema(product_id=TEXT, product_name=TEXT, category=TEXT),
    "store_directory": _schema(
        store_id=TEXT, store_name=TEXT, city=TEXT, region=TEXT, listed_on=DATE
    ),
}

STAR_SCHEMAS = {
    "dim_date": _schema(
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        quarter=INT,
        day_of_week=TEXT,
        is_weekend=INT,
    ),
    "dim_store": _schema(city=TEXT, region=TEXT, store_id=LONG, store_name=TEXT),
    "dim_product": _schema(
        product_sk=INT,
        product_id=INT,
        product_name=TEXT,
        category=TEXT,
        unit_price=DOUBLE,
        **_VALIDITY_FIELDS
    ),
    "dim_customer": _schema(
        customer_sk=INT,
        customer_id=INT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        tier=TEXT,
        **_VALIDITY_FIELDS
    ),
    "fact_sales": _schema(
        order_id=TEXT,
        product_sk=INT,
        customer_sk=INT,
        store_id=INT,
        order_date=DATE,
        quantity=INT,
        unit_price=DOUBLE,
        total_amount=DOUBLE,
        channel=TEXT,
    ),
}
