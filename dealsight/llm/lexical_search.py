"""Ranked search by words: term at a time, rarest first, with a limit on the documents that are still added."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import read, stored

BLOCK_DOCUMENTS = 32_768
TILE_QUERIES = 2_000

# A term is a run of digits, ASCII letters and all characters beyond ASCII; in UTF-8 the latter are bytes from 0x80.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text with A-Z in lower case, in order; none if it is null."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Query:
    """Terms by number, rarest first, with their weights."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Postings:
    """The documents of one block by term: those of term ``t`` lie between ``starts[t]`` and ``starts[t + 1]``."""

    doc_ids: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray


def invert(frame: pd.DataFrame, vocabulary: int, documents: int, words: int) -> Postings:
    """The postings of a block of counted documents; an impact is what a term of weight 1 adds to a score."""
    held = [np.frombuffer(t, "<i4") for t in frame["terms"]]
    found, times = np.concatenate(held), np.frombuffer(b"".join(frame["times"]), "<i8")
    rows = np.repeat(np.arange(len(frame)), [len(t) for t in held])
    length = 50 + 50 * frame["n"].to_numpy("i8") * documents // words
    impacts = 1_000_000_000 * times // (1000 * times + 20 * length[rows])
    order = np.argsort(found, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(found, minlength=vocabulary))])
    highest = np.zeros(vocabulary, "i8")
    np.maximum.at(highest, found, impacts)
    return Postings(frame["doc_id"].to_numpy("i8"), starts, rows[order], impacts[order], highest)


def best_of_block(query: Query, block: Postings, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` best documents of a block, of those that score ``least`` or more.

    Terms come rarest first. A document gets an accumulator with its first term, as long as the terms that are
    left could lift a new one to the ``k``-th best partial score. From then on only documents that
    have an accumulator are looked up in the longer lists of the frequent terms, so their scores are exact.
    """
    scores = np.zeros(len(block.doc_ids), "i8")
    bounds = np.cumsum((query.weights * block.highest[query.terms])[::-1])[::-1]  # of each term and all after it
    members = None
    for term, weight, bound in zip(query.terms, query.weights, bounds):
        rows, impacts = (x[block.starts[term]:block.starts[term + 1]] for x in (block.rows, block.impacts))
        if members is None:
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if bound < least:
                members = np.flatnonzero(scores)
        if members is None:
            scores[rows] += weight * impacts
        elif len(rows):
            members = members[scores[members] + bound >= least]
            at = np.minimum(np.searchsorted(rows, members), len(rows) - 1)
            here = rows[at] == members
            scores[members[here]] += weight * impacts[at[here]]
    found = np.flatnonzero(scores >= least) if members is None else members[scores[members] >= least]
    best = found[np.lexsort((block.doc_ids[found], -scores[found]))[:k]]
    return block.doc_ids[best], scores[best]


def _search_tile(documents: DataFrame, items: list[tuple[int | None, str | None]], k: int, block_documents: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each part of the table."""
    asked = [(item, sorted(set(terms(text)))) for item, text in items]
    numbers = {term: n for n, term in enumerate(sorted({t for _, some in asked for t in some}))}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                words = terms(text)
                times = Counter(map(numbers.get, words))
                times.pop(None, None)
                rows.append((doc, len(words), np.array([*times], "<i4").tobytes(), np.array([*times.values()], "<i8").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"]).astype({"doc_id": "Int64"})

    counted = stored(documents.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n long, terms binary, times binary"), "term_counts")

    def holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(numbers), "i8")
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["terms"]), "<i4"), minlength=len(numbers))
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    size, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(numbers), "i8")
    for row in counted.select("terms").mapInPandas(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]  # a row for each term of the queries
    queries = []
    for item, some in asked:
        by_holders = sorted((int(held[numbers[t]]), numbers[t]) for t in some if held[numbers[t]])
        weights = [math.floor(1000 * math.log((2 * size + 2) / (2 * n + 1))) for n, _ in by_holders]
        queries.append(Query(item, np.array([t for _, t in by_holders], "i8"), np.array(weights, "i8")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(queries)
        for frame in in_blocks(frames, block_documents):
            block = invert(frame, len(numbers), size, words)
            for i, (query, (ids, scores)) in enumerate(zip(queries, best)):
                more = best_of_block(query, block, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                first = np.lexsort((ids, -scores))[:k]
                best[i] = ids[first], scores[first]
        for query, (ids, scores) in zip(queries, best):
            item = pd.array([query.item_id] * len(ids), "Int64")
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return counted.where("doc_id is not null and octet_length(terms) > 0").mapInPandas(
        search, "item_id long, doc_id long, score long")


def in_blocks(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Frames put together to ``rows`` rows or a little more; the last may have fewer."""
    waiting, size = [], 0
    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(waiting, ignore_index=True)
            waiting, size = [], 0
    if size:
        yield pd.concat(waiting, ignore_index=True)


def ranked_search(items: DataFrame, documents: DataFrame, k: int = 50, tile: int = TILE_QUERIES,
                  block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank, doc_id and score.

    ``items`` holds item_id and text, ``documents`` doc_id and text. A document scores for each term that it shares
    with the item: more if few documents hold the term, if it holds it often, and if it is short. Only
    scores above 0 count, and ties go to the smaller doc_id. Each task goes through its documents in blocks with
    all queries, about ``tile`` at a time.

    Null and empty texts have no terms, and so no results. Rows without a doc_id count in the statistics, but
    are no results. Of items that repeat an id the one with the smallest text is used. Texts of any length
    count whole. An empty table gives an empty result.
    """
    ensure_workers_import(documents.sparkSession)
    items = stored(items.groupBy("item_id").agg(F.min("text").alias("text")), "search_items")
    tiles = max(1, -(-items.count() // tile))
    place = F.pmod(F.xxhash64("item_id"), F.lit(tiles))
    found = None
    for n in range(tiles):
        some = _search_tile(documents, [tuple(r) for r in items.where(place == n).collect()], k, block_documents)
        found = some if found is None else found.union(some)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The documents that come nearest to each benchmark item in their words: item_id, rank, doc_id and score."""
    return ranked_search(read(spark, root, "benchmark"), read(spark, root, "documents"), k)
