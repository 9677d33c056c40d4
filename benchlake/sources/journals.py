"""Append-only tables organized by date.

A redelivered row has the same date as the original. To deduplicate a batch against a table, a job
therefore reads only the dates in the batch, regardless of the table's history or how late the batch arrives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc
from pyspark.sql.types import StructType

from benchlake.operators.frames import union_all
from benchlake.sources.files import exists, is_file, list_names_descending


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet table partitioned by month. `day` names the date column the month is derived from."""

    location: str
    schema: str
    day: str

    def read(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days`. A table that doesn't exist yet reads as empty."""
        df = self._with_month(spark)
        if days is not None:
            months = sorted({day.replace(day=1) for day in days})
            df = df.where(_day_filter("month", months) & _day_filter(self.day, days))
        return df.drop("month")

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`."""
        date_filter = (col("month") >= start_date.replace(day=1)) & (
            col(self.day) >= start_date
        )
        return self._with_month(spark).where(date_filter).drop("month")

    def _with_month(self, spark: SparkSession) -> DataFrame:
        paths = [self.location] if exists(spark, self.location) else []
        return spark.read.schema(f"{self.schema}, month date").parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Append rows, sorted by day so that readers can skip other days using Parquet statistics."""
        spark = df.sparkSession
        # Once month partitions exist, Spark would ignore any unpartitioned files in the table root.
        if is_file(spark, self.location) or any(
            list_names_descending(spark, self.location, "*.parquet")
        ):
            raise ValueError(f"{self.location} holds rows that are not filed by month")
        output_df = df.select(
            *StructType.fromDDL(self.schema).names,
            trunc(self.day, "month").alias("month"),
        )
        output_df.sortWithinPartitions("month", self.day).write.parquet(
            self.location, "append", "month"
        )


def _day_filter(column: str, days: Sequence[date]) -> Column:
    date_literals = ", ".join(f"date '{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({date_literals})") if days else lit(False)


def filter_unseen_rows(
    batch_df: DataFrame, key: Sequence[str], *journals: Journal, where: str = "true"
) -> DataFrame:
    """Anti-join `batch_df` on `key` against the journal rows that match the `where` condition.

    The batch must have the journals' day column. Its distinct dates, inherently few, are collected to the driver.
    """
    spark = batch_df.sparkSession
    existing_journals = [
        journal for journal in journals if exists(spark, journal.location)
    ]
    if not existing_journals:
        return batch_df
    days = [
        row[0]
        for row in batch_df.select(existing_journals[0].day)
        .dropna()
        .distinct()
        .collect()
    ]
    seen_keys_df = union_all(
        journal.read(spark, days).where(where).select(*key)
        for journal in existing_journals
    )
    return batch_df.join(seen_keys_df, list(key), "left_anti")


def get_distinct_unseen_rows(
    batch_df: DataFrame, key: Sequence[str], *journals: Journal, where: str = "true"
) -> DataFrame:
    """Apply `filter_unseen_rows` and drop exact duplicates."""
    return filter_unseen_rows(batch_df, key, *journals, where=where).distinct()
