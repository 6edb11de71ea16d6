"""Vector tables: replacing a document's chunk vectors and indexing new startup summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as LB

REPORT_COLUMNS = ["vec_id", "document_id", "text", "industry", "year"]


def upsert_chunk_vectors(target: DataFrame, chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace every chunk vector of each re-indexed document; returns ``(next report corpus, rejected)``.

    ``target`` is the report corpus (``vec_id, document_id, text, industry, year,
    embedding``); ``chunks`` has ``document_id, chunk_no, chunk, industry, year,
    embedding``. A document with any embedding whose length differs from the
    corpus dimension (the length of its vectors) is rejected whole and left as it
    was. Documents not among the chunks are untouched.
    """
    dims = target.select(F.size("embedding").alias("d")).filter(F.col("d") > 0).distinct()
    dim = dims.agg(F.max("d")).scalar()
    per_doc = chunks.groupBy("document_id").agg(
        F.sum(F.when(F.size("embedding") != F.coalesce(dim, F.size("embedding")), 1).otherwise(0)).alias("_bad"))
    rejected = per_doc.filter(F.col("_bad") > 0).select("document_id")
    accepted = chunks.join(rejected, "document_id", "left_anti")
    new_rows = accepted.select(
        F.concat(F.col("document_id"), F.lit("_chunk_"), F.col("chunk_no").cast("string")).alias("vec_id"),
        "document_id", F.col("chunk").alias("text"), "industry", "year", "embedding")
    kept = target.join(accepted.select("document_id").distinct(), "document_id", "left_anti")
    return kept.select(*REPORT_COLUMNS, "embedding").unionByName(new_rows), rejected


def replace_documents(target: DataFrame, names: DataFrame, chunks: DataFrame) -> DataFrame:
    """The next report corpus: all old vectors of the documents in ``names`` go, ``chunks`` come in.

    ``names`` has ``document_id``; ``chunks`` has the columns of the corpus. An old
    vector of another document goes too where a chunk takes its ``vec_id``.
    """
    kept = target.join(names, "document_id", "left_anti").join(chunks.select("vec_id"), "vec_id", "left_anti")
    return kept.select(*REPORT_COLUMNS, "embedding").unionByName(chunks.select(*REPORT_COLUMNS, "embedding"))


def classify_new_startups(startups: DataFrame, vector_store: DataFrame, as_of: Column) -> DataFrame:
    """Decide which startup summaries to index: ``inserted`` or ``duplicate`` by lower-cased name.

    A startup is a duplicate when its lower-cased name is already in the startup
    corpus or belongs to an input row with a smaller startup_id.
    """
    nonempty = F.col("summary_report").isNotNull() & (F.col("summary_report") != "") \
        & F.col("startup_name").isNotNull() & (F.col("startup_name") != "")
    rows = startups.filter(nonempty).withColumn("_k", F.lower("startup_name"))
    indexed = vector_store.filter(F.col("corpus") == "startup").select(F.lower("startup_name").alias("_k")) \
        .filter(F.col("_k").isNotNull()).distinct().withColumn("_indexed", F.lit(True))
    first = rows.groupBy("_k").agg(F.min("startup_id").alias("_first"))
    out = rows.join(indexed, "_k", "left").join(first, "_k")
    dup = F.col("_indexed").isNotNull() | (F.col("startup_id") > F.col("_first"))
    ins = ~dup
    return out.select(
        "startup_id", "startup_name", "industry",
        F.when(dup, "duplicate").otherwise("inserted").alias("outcome"),
        F.when(ins, LB.summary_vector_id(F.col("startup_name"), as_of)).alias("vec_id"),
        F.when(ins, F.col("summary_report")).alias("text"),
        F.when(ins, F.lit("no")).alias("invested"))
