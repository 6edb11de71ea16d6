"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealsight.llm.common import read, stored
from dealsight.llm.language import in_known_language
from dealsight.llm.mixing import mix_documents
from dealsight.llm.packing import packed_documents
from dealsight.llm.secret_scan import default_scanner, without_secrets
from dealsight.llm.simhash import without_near_duplicates

# The workers that pack also hold what the earlier stages loaded, so they keep fewer words than packing alone would.
WORDS_REMEMBERED = 150_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in a language."""
    return in_known_language(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials masked in their texts."""
    return without_secrets(docs, default_scanner(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every document into token ids and place them in the training sequences."""
    return packed_documents(docs, remembered=WORDS_REMEMBERED)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of folder ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
