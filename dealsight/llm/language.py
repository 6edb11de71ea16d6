"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import read, stored, whole_row

N = 4
UNKNOWN = "und"
ROWS = 2**18
HASHES = 3
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "u8")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(n).isalpha() for n in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """A 64-bit key for each run of ``N`` characters of a text; none if it has no letter.

    Letters count in lower case. Whatever lies between two words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, "u8")
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True  # the space before the first word
    codes = np.where(letter, codes, 32)[kept].astype("u8")
    if not letter[1]:
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    codes = np.append(codes, np.full(max(0, N - len(codes)), 32, "u8"))
    keys = np.zeros(len(codes) - N + 1, "u8")
    for i in range(N):
        keys = keys << np.uint64(16) ^ codes[i:len(codes) - N + 1 + i]
    return keys


def _places(keys: np.ndarray, which: int) -> np.ndarray:
    """Where hash function ``which`` puts each n-gram: one of ``ROWS`` rows."""
    return (keys * MULTIPLIERS[which] >> np.uint64(64 - ROWS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bloom filters of all languages, stored by row: bit ``i`` of a row belongs to ``languages[i]``."""

    languages: list[str]
    rows: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its share of the evidence; ``und`` and 0 without a letter."""
        keys = ngrams(text) if text else ()
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0
        known = self.rows[_places(keys, 0)]
        for which in range(1, HASHES):
            known = known & self.rows[_places(keys, which)]
        hits = np.array([np.count_nonzero(known[:, i // 64] >> np.uint64(i % 64) & np.uint64(1))
                         for i in range(len(self.languages))])
        by_chance = self.by_chance()
        sure = np.maximum((hits - len(keys) * by_chance) / (1 - by_chance), 0)
        best = int(sure.argmax())
        return self.languages[best], float(sure[best] / max(sure.sum(), 1e-9))

    def by_chance(self) -> np.ndarray:
        """How often each language's filter claims an n-gram that it doesn't hold."""
        if not hasattr(self, "_by_chance"):
            full = [np.mean(self.rows[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
            self._by_chance = np.minimum(np.array(full) ** HASHES, 0.99)
        return self._by_chance


def learn_languages(labelled: DataFrame, per_language: int = 5000, ngrams_each: int = 20_000,
                    few: int = 100) -> LanguageFilters:
    """Filters learned from ``labelled`` (text, lang), from about ``per_language`` texts of each language.

    A language's filter holds its ``ngrams_each`` most frequent n-grams, but for those that are over
    twice as frequent in another language. N-grams that occur once count only for languages with fewer than
    ``few`` texts. Rows with a null text or lang teach nothing; without any other, no language is learned.
    """
    ensure_workers_import(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(per_language) / F.element_at(F.create_map(*(F.lit(x) for kv in counts.items() for x in kv)), F.col("lang")) \
        if counts else F.lit(0.0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (some.iloc[at:at + 500] for some in frames for at in range(0, len(some), 500)):
            for lang, texts in frame.groupby("lang")["text"]:
                keys, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "ngram": keys.view("i8"), "n": n})

    found = stored(labelled.where(drawn < share).select("lang", "text").mapInPandas(count, "lang string, ngram long, n long")
                   .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
                   .where((F.col("n") > 1) | F.col("lang").isin([lang for lang, n in counts.items() if n < few])), "language_ngrams")
    totals = found.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = found.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    highest = rates.groupBy("ngram").agg(F.max("rate").alias("highest"))
    kept = rates.join(highest, "ngram").where("2 * rate >= highest")
    most = (kept.withColumn("place", F.expr("row_number() over (partition by lang order by rate desc, ngram)"))
            .where(F.col("place") <= ngrams_each).groupBy("lang").agg(F.collect_list("ngram").alias("ngrams")))
    learned = {r["lang"]: np.array(r["ngrams"], "i8").view("u8") for r in most.collect()}
    languages = sorted(learned)
    rows = np.zeros((ROWS, -(-len(languages) // 64)), "u8")
    for i, lang in enumerate(languages):
        for which in range(HASHES):
            places = np.unique(_places(learned[lang], which))
            rows[places, i // 64] |= np.uint64(1) << np.uint64(i % 64)
    return LanguageFilters(languages, rows)


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add lang_pred and score to ``documents``, from the whole of ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Columns of these names are replaced.
    """
    ensure_workers_import(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(filters)  # 2 MB for up to 64 languages

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in some], columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*(F.col(f"`{c}`") for c in kept), predict("text").alias("_found")).select(
        *(F.col(f"`{c}`") for c in kept), "_found.*")


def held_out() -> Column:
    """A fifth of all documents, chosen by doc_id, from which nothing is learned; rows without one are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred and score."""
    documents = read(spark, root, "documents")
    filters = learn_languages(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text", held_out().alias("held_out")), filters).drop("text")


def in_known_language(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text is in some language that could be learned.

    Those without a letter go, and those without evidence for any of the languages.
    If no row says its language, none can be learned, and every text with a letter stays.
    """
    filters = learn_languages(documents.where(~held_out()))
    if not filters.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(documents.select(whole_row(documents), "text"), filters)
    return found.where("score > 0").select("_row.*")
