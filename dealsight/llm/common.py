"""Steps that several operators share: reading tables and gapless numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.groups import components
from ..session import ensure_workers_import, stored
from ..tables import table_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of folder ``root``, ready for Python workers."""
    ensure_workers_import(spark)
    return spark.read.parquet(table_path(root, table))


def whole_row(rows: DataFrame) -> Column:
    """All columns of ``rows``, whatever their names, as one struct; ``select("_row.*")`` gives them back."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in rows.columns)).alias("_row")


def numbered(rows: DataFrame, group: str, bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of every ``group`` from 0 without a gap, as column ``name``.

    Each group is numbered bucket by bucket: counts say where a bucket begins, and only the rows of
    one bucket are ever sorted together. ``rows`` is read twice, so it should be a stored table;
    neither key may be null.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, bucket).agg(F.count("*").alias("_n"))
              .select(group, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    return (rows.withColumn("_inside", inside).join(starts, [group, bucket])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside"))


def whole_runs(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of rows sorted by ``key``, cut anew so that no key is spread over two frames."""
    rest = None
    for frame in frames:
        if rest is not None and len(rest):
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        last = frame[key] == frame[key].iloc[-1]
        rest = frame[last]
        if not last.all():
            yield frame[~last].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)
