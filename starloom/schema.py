"""Schemas and constraints for the tables that the library reads and writes.

Parquet does not enforce the constraints; `starloom.quality.constraints` validates them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 6)
REVENUE = DecimalType(20, 6)

# Known values of `sales_channel_id`.
STORE_CHANNEL = 1
ONLINE_CHANNEL = 2


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is its length limit in the star schema, in code points."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The `natural_key` column identifies a row in the source systems."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    natural_key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[str]:
        """The key columns, each of which must be unique."""
        return [
            name
            for name in self.columns
            if name in (self.primary_key, self.natural_key)
        ]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def surrogate_key(self) -> str | None:
        """The primary key, if it is generated by the warehouse."""
        return None if self.primary_key == self.natural_key else self.primary_key


_CUSTOMER_TEXT_FIELDS = (
    Field("club_member_status", TEXT, max_length=50),
    Field("fashion_news_frequency", TEXT, max_length=50),
    Field("postal_code", TEXT, max_length=255),
)
_ARTICLE_TEXT_FIELDS = (
    Field("product_type_name", TEXT, max_length=100),
    Field("product_group_name", TEXT, max_length=100),
    Field("colour_group_name", TEXT, max_length=100),
    Field("department_name", TEXT, max_length=100),
    Field("index_name", TEXT, max_length=100),
)
CUSTOMER_TEXT_COLUMNS = tuple(field.name for field in _CUSTOMER_TEXT_FIELDS)
ARTICLE_TEXT_COLUMNS = tuple(field.name for field in _ARTICLE_TEXT_FIELDS)

# The three source system exports. Each table name is the keyword that identifies its files.

TRANSACTIONS = Table(
    "transactions",
    (
        Field("t_dat", DATE, required=True),
        Field("customer_id", TEXT, required=True),
        Field("article_id", TEXT, required=True),
        Field("price", DOUBLE, required=True),
        Field("sales_channel_id", BIGINT, required=True),
    ),
)
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT, required=True, max_length=255),
        Field("age", DOUBLE),
        *_CUSTOMER_TEXT_FIELDS,
    ),
    natural_key="customer_id",
)
ARTICLES = Table(
    "articles",
    (Field("article_id", TEXT, required=True, max_length=20), *_ARTICLE_TEXT_FIELDS),
    natural_key="article_id",
)
EXPORTS = (TRANSACTIONS, CUSTOMERS, ARTICLES)

# Raw layer of a data folder: landed exports, a change log, and text files with one row per line.

RAW_TRANSACTIONS = Table(
    "raw_transactions", (*TRANSACTIONS.fields, Field("landed_at", TIMESTAMP))
)
RAW_CUSTOMERS = replace(CUSTOMERS, name="raw_customers")
RAW_ARTICLES = replace(ARTICLES, name="raw_articles")
RAW_TABLES = (RAW_TRANSACTIONS, RAW_CUSTOMERS, RAW_ARTICLES)
CUSTOMER_UPDATES = Table(
    "customer_updates",
    (
        Field("update_id", BIGINT, required=True),
        *CUSTOMERS.fields,
        Field("changed_at", TIMESTAMP),
    ),
)
LANDING_LINES = Table(
    "landing_lines",
    (
        Field("folder", TEXT, required=True),
        Field("file_name", TEXT, required=True),
        Field("line_no", BIGINT, required=True),
        Field("line", TEXT, required=True),
    ),
)

# Star schema tables.

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_sk", BIGINT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", INT, required=True),
        Field("month", INT, required=True),
        Field("day", INT, required=True),
        Field("quarter", INT, required=True),
        Field("season", TEXT, max_length=20),
    ),
    primary_key="date_sk",
    natural_key="date_sk",
)
DIM_CHANNEL = Table(
    "dim_channel",
    (
        Field("channel_sk", BIGINT, required=True),
        Field("sales_channel_id", BIGINT, required=True),
    ),
    primary_key="channel_sk",
    natural_key="sales_channel_id",
)
DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_sk", BIGINT, required=True),
        Field("customer_id_nk", TEXT, required=True, max_length=255),
        Field("age", INT),
        Field("generation_cohort", TEXT, max_length=50),
        *_CUSTOMER_TEXT_FIELDS,
    ),
    primary_key="customer_sk",
    natural_key="customer_id_nk",
)
DIM_ARTICLE = Table(
    "dim_article",
    (
        Field("article_sk", BIGINT, required=True),
        Field("article_id_nk", TEXT, required=True, max_length=20),
        *_ARTICLE_TEXT_FIELDS,
    ),
    primary_key="article_sk",
    natural_key="article_id_nk",
)
FACT_SALES = Table(
    "fact_sales",
    (
        Field("ventas_id", BIGINT, required=True),
        Field("date_sk", BIGINT),
        Field("customer_sk", BIGINT),
        Field("article_sk", BIGINT),
        Field("channel_sk", BIGINT),
        Field("price", PRICE, required=True),
    ),
    primary_key="ventas_id",
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_ARTICLE, DIM_CHANNEL)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
SURROGATE_KEYS = tuple(
    table.surrogate_key for table in STAR_TABLES if table.surrogate_key
)
