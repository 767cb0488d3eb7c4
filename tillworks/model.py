"""Schemas and constraints for the shop tables, and the `Shop` container used by operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
QUANTITY = IntegerType()
PRICE = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)
REVENUE = DecimalType(38, 6)

# Allowed values for the two enum columns.
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")

# Sentinel in text files for an order without a customer. Typed tables use null instead.
UNKNOWN_CUSTOMER = "UNKNOWN"

# Spark cannot skip Parquet files on a TIMESTAMP_NTZ filter, so stored orders also carry the date.
STORED_DAY = "stored_day"


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the nullable `columns` in order."""
    inherited = [column for base in bases for column in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of one of the four shop tables. The first column is the primary key."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def text_schema(self) -> StructType:
        """The raw CSV schema, with every column typed as a string."""
        return build_schema(**dict.fromkeys(self.columns, TEXT))


CUSTOMERS = Table(
    "customers",
    build_schema(
        customer_id=ID,
        customer_name=TEXT,
        email=TEXT,
        registration_date=TIME,
        customer_type=TEXT,
    ),
    optional=("email",),
    allowed_values={"customer_type": CUSTOMER_TYPES},
)
PRODUCTS = Table(
    "products",
    build_schema(
        product_id=ID,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        cost_price=PRICE,
    ),
)
ORDERS = Table(
    "orders",
    build_schema(
        order_id=ID, customer_id=ID, order_date=TIME, status=TEXT, region_code=TEXT
    ),
    optional=("customer_id",),
    allowed_values={"status": ORDER_STATUSES},
)
ORDER_ITEMS = Table(
    "order_items",
    build_schema(
        item_id=ID,
        order_id=ID,
        product_id=ID,
        quantity=QUANTITY,
        unit_price=PRICE,
        discount_percent=PERCENT,
    ),
    parents=(ORDERS, PRODUCTS),
)
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

ORDER_FEED_SCHEMA = build_schema(
    build_schema(event_id=ID), ORDERS.schema, changed_at=TIME, sent_at=TIME
)
ITEM_FEED_SCHEMA = build_schema(ORDER_ITEMS.schema, sent_at=TIME)
CSV_UPLOADS_SCHEMA = build_schema(
    file_id=ID, file_name=TEXT, table_name=TEXT, content=TEXT
)
REPORT_REQUESTS_SCHEMA = build_schema(
    request_id=ID, report_type=TEXT, start_date=TEXT, end_date=TEXT
)


class Shop(NamedTuple):
    """DataFrames for the four shop tables, either typed or as raw strings before loading."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def build(cls, get_df: Callable[[Table], DataFrame]) -> Shop:
        """Build a shop by calling `get_df` for each table."""
        return cls(**{table.name: get_df(table) for table in TABLES})

    def rows(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view named `<prefix><table name>`."""
        for table in TABLES:
            self.rows(table).select(table.columns).createOrReplaceTempView(
                prefix + table.name
            )
