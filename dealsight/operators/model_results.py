"""Results of model calls, kept by the digests of model and input, so that a text is passed to a model once.

A store is a folder with one Parquet table for each model. It only grows, by the results of new
texts. Failed calls are reported to their run but not kept, so the next run tries them again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import large, stored
from . import inference as INF


def with_result(rows: DataFrame, text: str, name: str, call: Callable[[Column, Callable], Column], model: Callable,
                store: str | None = None) -> DataFrame:
    """``rows`` with a column ``name``: what ``call`` (``embed`` or ``generate``) gives for column ``text``.

    With a ``store`` the model sees only texts whose result isn't there yet, each once however many
    rows hold it. A NULL text then has a NULL result. Without one every row is a call.
    """
    if store is None:
        return rows.withColumn(name, call(F.col(text), model))
    spark = rows.sparkSession
    rows = rows.withColumn("_digest", F.sha2(F.col(text).cast("binary"), 256))
    missing = rows.filter(F.col(text).isNotNull()).select("_digest", F.col(text).alias("_text"))
    results = missing.select("_digest", call(F.col("_text"), model).alias(name))
    path = os.path.join(store, f"model={INF.model_key(model)[:32]}")
    spark.createDataFrame([], results.schema).write.mode("ignore").parquet(path)

    def kept() -> DataFrame:
        return spark.read.schema(results.schema).parquet(path)

    new = missing.join(kept().select("_digest"), "_digest", "left_anti").dropDuplicates(["_digest"])
    made = stored(new.select("_digest", call(F.col("_text"), model).alias(name)), "model_results")
    failed = F.col(f"{name}.error").isNotNull() if "error" in getattr(made.schema[name].dataType, "names", []) else F.lit(False)
    made.filter(~failed).write.mode("append").parquet(path)
    found = kept().unionByName(made.filter(failed)).dropDuplicates(["_digest"])
    return rows.join(large(found), "_digest", "left").drop("_digest")
