"""Builders for small test tables. Trailing columns omitted from a row default to null."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starloom import schema
from starloom.operators.frames import create_local_dataframe
from starloom.schema import Table
from starloom.sources.tables import table_path
from starloom.star import Star

ALL_TABLES = (
    *schema.RAW_TABLES,
    schema.CUSTOMER_UPDATES,
    schema.LANDING_LINES,
    *schema.STAR_TABLES,
)

Rows = Iterable[Sequence]


def make_df(spark: SparkSession, table: Table, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_parquet(path: str | Path, table: Table, rows: Rows) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_data_folder(folder: Path, tables: Mapping[Table, Rows]) -> str:
    for table in ALL_TABLES:
        write_parquet(table_path(str(folder), table), table, tables.get(table, ()))
    return str(folder)


def make_date_row(day: date, season: str | None = None) -> tuple:
    return (
        date_key(day),
        day,
        day.year,
        day.month,
        day.day,
        (day.month + 2) // 3,
        season,
    )


def date_key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def make_star(
    spark: SparkSession, sales: Rows, customers: Rows = (), articles: Rows = ()
) -> Star:
    """Build a star schema of online sales from (date, customer key, article key, price) rows."""
    sales = [(date.fromisoformat(day), *rest) for day, *rest in sales]
    facts = [
        (sale_id, date_key(day), customer_sk, article_sk, 1, Decimal(str(price)))
        for sale_id, (day, customer_sk, article_sk, price) in enumerate(sales, 1)
    ]
    return Star.of(
        fact_sales=make_df(spark, schema.FACT_SALES, facts),
        dim_date=make_df(
            spark, schema.DIM_DATE, {make_date_row(day) for day, *_ in sales}
        ),
        dim_customer=make_df(
            spark, schema.DIM_CUSTOMER, customers or [(1, "ann", 20, "Gen Z")]
        ),
        dim_article=make_df(
            spark, schema.DIM_ARTICLE, articles or [(1, "0000000001", "Dress")]
        ),
        dim_channel=make_df(spark, schema.DIM_CHANNEL, [(1, schema.ONLINE_CHANNEL)]),
    )


def make_transaction(
    day: str | None, customer_id="ann", article_id="1", price=1.0, channel_id=2
) -> tuple:
    """Build a transaction row whose default ids match `CUSTOMERS` and `ARTICLES`."""
    return day and date.fromisoformat(day), customer_id, article_id, price, channel_id


CUSTOMERS = (("ann", 20.0), ("bo", 50.0))
ARTICLES = (("0000000001", "Dress"), ("2", "Coat"))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_star_rows(star: Star, with_sale_ids: bool = True) -> dict[str, Counter]:
    tables = {table.name: star.table(table) for table in schema.STAR_TABLES}
    ignored_columns = () if with_sale_ids else ("ventas_id",)
    return {
        name: Counter(df.drop(*ignored_columns).collect())
        for name, df in tables.items()
    }


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate `expression` for each of `values`, exposed as the column `value`."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def _to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))
