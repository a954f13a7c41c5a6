"""A snapshot of the star schema, used as the input to every report and model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, within
from starloom.functions.text import normalize_label
from starloom.operators.joins import broadcast_if_tiny, join_lookup_tables
from starloom.schema import (
    DIM_ARTICLE,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_SALES,
    Table,
)


class Star:
    """The fact table and its four dimensions, loaded lazily through `read_table`.

    `read_date_range`, if given, reads only the files that may contain facts between two date keys.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        read_date_range: Callable[[int, int], DataFrame] | None = None,
    ):
        self.table = cache(read_table)
        self._read_span = read_date_range or (lambda start_sk, end_sk: self.facts)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Star:
        """Create a `Star` from DataFrames keyed by table name."""
        return cls(lambda table: dfs[table.name])

    @property
    def spark(self) -> SparkSession:
        return self.facts.sparkSession

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_SALES)

    @property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    @property
    def articles(self) -> DataFrame:
        return self.table(DIM_ARTICLE)

    @property
    def channels(self) -> DataFrame:
        return self.table(DIM_CHANNEL)

    def calendar(self, *columns: str | Column) -> DataFrame:
        """Return `date_sk` and the given date attributes for a broadcast join to the facts."""
        return broadcast_if_tiny(self.dates.select("date_sk", *columns))

    def dated_facts(self, *columns: str | Column) -> DataFrame:
        """Inner join the facts to `dim_date`, adding the given date attributes."""
        return self.facts.join(self.calendar(*columns), "date_sk")

    def monthly_facts(self) -> DataFrame:
        """Inner join the facts to `dim_date`, adding the first day of the month as `month`."""
        return self.dated_facts(month_start("full_date").alias("month"))

    def channel_ids(self) -> DataFrame:
        """Return `channel_sk` and `sales_channel_id` for a broadcast join to the facts."""
        return broadcast_if_tiny(self.channels)

    def cohorts(self, keep_unknown: bool = False) -> DataFrame:
        """Return `customer_sk` and `cohort`, dropping null cohorts unless `keep_unknown` is set."""
        cohorts_df = self.customers.select(
            "customer_sk", F.col("generation_cohort").alias("cohort")
        )
        return (
            cohorts_df
            if keep_unknown
            else cohorts_df.filter(F.col("cohort").isNotNull())
        )

    def labels(self, column: str, alias: str) -> DataFrame:
        """Return `article_sk` and the normalized label for articles where `column` is not null."""
        labelled_df = self.articles.filter(F.col(column).isNotNull())
        return labelled_df.select("article_sk", normalize_label(column).alias(alias))

    def with_facts(self, facts_df: DataFrame) -> Star:
        """Return a `Star` with the same dimensions and `facts_df` as its fact table."""
        return Star(
            lambda table: facts_df if table == FACT_SALES else self.table(table)
        )

    def on_days(self, condition: Column) -> Star:
        """Return a `Star` filtered to the facts whose `dim_date` row satisfies `condition`."""
        dates_df = self.dates.filter(condition).select("date_sk")
        # Literal key bounds are pushed down to the scan for partition pruning and file skipping.
        start_sk, end_sk = (
            dates_df.agg(F.min("date_sk"), F.max("date_sk")).fillna(0).first()
        )
        facts_df = self._read_span(start_sk, end_sk).filter(
            F.col("date_sk").between(start_sk, end_sk)
        )
        return self.with_facts(
            facts_df.join(broadcast_if_tiny(dates_df), "date_sk", "left_semi")
        )

    def sliced(
        self,
        date_from: date | None = None,
        date_to: date | None = None,
        cohorts: Sequence[str] | None = None,
    ) -> Star:
        """Return a `Star` filtered by the dashboard slicers: an inclusive date range and cohorts.

        Every report accepts the result in place of the full star, so the filters apply before
        any aggregation. A slicer set to `None` applies no filter.
        """
        star = self
        if date_from or date_to:
            star = star.on_days(within("full_date", date_from, date_to))
        if cohorts is not None:
            customer_keys_df = (
                self.cohorts()
                .filter(F.col("cohort").isin(list(cohorts)))
                .drop("cohort")
            )
            star = star.with_facts(
                join_lookup_tables(star.facts, {"customer_sk": customer_keys_df})
            )
        return star
