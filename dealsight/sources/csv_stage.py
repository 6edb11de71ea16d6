"""Staging CSV: listing rows written under load-date and page-range folders, and read back by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAGING_COLUMNS

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}

STAGE_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS]
    + [T.StructField("load_date", T.StringType()), T.StructField("page_range", T.StringType())])


def export_staging(staged: DataFrame, folder: str) -> None:
    """Write staging rows as CSV with a header, one folder per (load_date as yyyyMMdd, page_range).

    ``rebalance`` groups each folder's rows into few files while letting adaptive
    execution split a folder that holds a large share of the rows.
    """
    out = staged.select(*STAGING_COLUMNS, F.date_format("load_date", "yyyyMMdd").alias("load_date"), "page_range")
    out.hint("rebalance", "load_date", "page_range").write.mode("overwrite") \
        .options(**WRITE_OPTIONS).partitionBy("load_date", "page_range").csv(folder)


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Read staging CSV folders by position into nine strings plus the folder's load_date and page_range.

    The header line is skipped whatever it says; quoted fields may hold commas,
    doubled quotes and line breaks; an empty field is NULL.
    """
    raw = spark.read.schema(STAGE_FILE_SCHEMA).options(**READ_OPTIONS).csv(folder)
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in STAGING_COLUMNS], "load_date", "page_range")


def folder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per written (load_date, page_range) folder."""
    return load_staging(spark, folder).groupBy("load_date", "page_range").agg(F.count(F.lit(1)).alias("rows"))
