"""Packing documents into training sequences with little padding."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import numbered, read, stored
from .tokens import REMEMBERED, tokenizer_path, with_ids

WINDOW = 1024
BUCKETS = 4096

Pattern = tuple[int, list[int]]  # how many sequences hold these lengths


def cut_pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW, remembered: int = REMEMBERED) -> DataFrame:
    """The ids of every document in pieces of at most ``window``: doc_id, start, length, ids, doc_tokens.

    A null text has the end id alone. Only the last piece of a document is shorter than the window.
    """
    ensure_workers_import(documents.sparkSession)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in with_ids(frames, tokenizer, remembered):
            rows = [(doc, at // 4, len(ids[at:at + 4 * window]) // 4, ids[at:at + 4 * window], len(ids) // 4)
                    for doc, ids in zip(frame["doc_id"], frame["ids"]) for at in range(0, len(ids), 4 * window)]
            found = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            yield found.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def full_combinations(window: int, step: int = 64) -> np.ndarray:
    """Sets of two or three lengths that fill a window; of three, one is a multiple of ``step``. 0 is no piece."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = [(a, b, window - a - b) for a in range(step, window, step) for b in range(1, (window - a) // 2 + 1)]
    return np.array(pairs + triples)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination, none below 0, so that the lengths used come nearest to ``histogram``.

    This is a least-squares problem, solved by projected gradient steps with momentum.
    """
    def used(times: np.ndarray) -> np.ndarray:
        n = np.bincount(combinations.ravel(), np.repeat(times, combinations.shape[1]), len(histogram))
        n[0] = 0
        return n

    largest = np.ones(len(combinations))
    for _ in range(20):  # power iteration for the step length
        slope = used(largest)[combinations].sum(axis=1)
        largest, bound = slope / np.linalg.norm(slope), np.linalg.norm(slope) / np.linalg.norm(largest)
    times = ahead = np.zeros(len(combinations))
    for n in range(rounds):
        missing = histogram - used(ahead)
        missing[0] = 0
        new = np.maximum(0, ahead + missing[combinations].sum(axis=1) / (1.05 * bound))
        times, ahead = new, new + n / (n + 3) * (new - times)
    return times


def pack_greedily(histogram: np.ndarray, window: int) -> Iterator[Pattern]:
    """Use up all lengths of ``histogram``: the largest first, joined by the largest that still fit."""
    left = {length: int(n) for length, n in enumerate(histogram) if n and length}
    lengths = sorted(left)
    while lengths:
        pattern, room = [], window
        taken: dict[int, int] = {}
        at = len(lengths)
        while at:
            length = lengths[at - 1]
            while length <= room and taken.get(length, 0) < left[length]:
                pattern.append(length)
                taken[length] = taken.get(length, 0) + 1
                room -= length
            at = min(at - 1, bisect_right(lengths, room))
        times = min(left[length] // n for length, n in taken.items())
        yield times, pattern
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)


def sequence_patterns(histogram: np.ndarray, window: int) -> list[Pattern]:
    """Patterns of lengths that use every piece of ``histogram`` once; its index is a length, up to ``window``."""
    left = histogram.astype(np.int64).copy()
    patterns: list[Pattern] = [(int(left[window]), [window])] if left[window] else []
    left[window] = 0
    combinations = full_combinations(window)
    times = np.rint(repeat_counts(combinations, left)).astype(int)
    for i in np.argsort(-times, kind="stable"):
        lengths = [int(length) for length in combinations[i] if length]
        fit = min(int(times[i]), *(int(left[length]) // lengths.count(length) for length in lengths))
        if fit > 0:
            patterns.append((fit, lengths))
            for length in lengths:
                left[length] -= fit
    return patterns + list(pack_greedily(left, window))


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which hold doc_id, start, length and any other columns.

    Each piece has a length from 1 to ``window``. Only the number of pieces of each length reaches the
    driver. The plan made from it says which of the pieces of one length, by number, go where. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(BUCKETS))), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row for each length, at most ``window``
        histogram[row["length"]] = row["count"]
    places, sequence, used = [], 0, np.zeros(window + 1, np.int64)
    for times, lengths in sequence_patterns(histogram, window):
        offset = 0
        for length in lengths:
            places.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = spark.createDataFrame(places, "length long, first long, last long, sequence long, offset long")
    ranked = numbered(pieces, "length", "_bucket", [F.col("doc_id"), F.col("start")], "_number").alias("p")
    here = (F.col("p.length") == F.col("q.length")) & (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("last"))
    return ranked.join(F.broadcast(plan.alias("q")), here).select(
        *(F.col(f"p.`{c}`") for c in pieces.columns if c != "_bucket"),
        (F.col("sequence") + F.col("_number") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(documents: DataFrame, tokenizer: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """The pieces of ``documents`` with their token ids and places in the training sequences.

    Columns: doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset. ``ids`` holds little-endian 32-bit
    integers, and ids_crc32 is their checksum. A sequence is its pieces' ids in order of offset. Each worker keeps the
    ids of up to ``remembered`` words; with fewer it needs less memory and more time.
    """
    pieces = cut_pieces(documents, tokenizer_path(tokenizer), remembered=remembered)
    return pack(pieces.select("doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where all documents go in sequences of at most 1024 tokens, with checksums in place of the ids."""
    pieces = cut_pieces(read(spark, root, "documents"), tokenizer_path(tokenizer))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
