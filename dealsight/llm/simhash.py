"""Near-duplicate texts by SimHash, with distances to reference fingerprints to discard pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import components, read, stored, whole_row

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
REFERENCES = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A bit is 1 if it is in more than half of the hashes of the shingles, repeats included.
    """
    found = (text or "").encode().lower().split()  # bytes: only A-Z have a lower case, only ASCII space splits
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint of every row of ``documents``; texts of any length count whole."""
    ensure_workers_import(documents.sparkSession)

    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id", "text_hash"]].assign(fingerprint=[fingerprint(t, words) for t in frame["text"]])

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        make, "doc_id long, text_hash long, fingerprint long")


def _bits(first: int, last: int) -> Column:
    """The bits of a fingerprint from ``first`` up to, not including, ``last``."""
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << last - first) - 1)


def _near_stars(distinct: DataFrame) -> DataFrame:
    """Links between fingerprints that differ within one run of ``MOST_BITS`` bits only.

    All that agree outside such a run are within reach of each other, so the smallest stands for them.
    """
    runs = [F.struct(F.lit(at).alias("run"), F.col("fingerprint").bitwiseAND(
        F.lit(np.array(~(((1 << MOST_BITS) - 1) << at) & (1 << 64) - 1, "u8").astype("i8").item())).alias("rest"))
        for at in range(0, 64, MOST_BITS)]
    keys = distinct.select("fingerprint", F.explode(F.array(*runs)).alias("key"))
    smallest = keys.groupBy("key").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
    return smallest.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b")


def near_links(distinct: DataFrame, most: int = MOST_BITS, references: int = REFERENCES) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints of different ``island`` that differ in at most ``most`` bits.

    Distances to ``references`` fixed fingerprints are worked out once for each row. Two fingerprints
    can't be nearer than the largest difference of these distances, so most pairs go without a look at
    their bits. Cut into ``most + 2`` pieces, near fingerprints agree on two pieces at least; only
    rows that do so meet.
    """
    points = np.random.default_rng(SEED).integers(-2**63, 2**63, references)
    cuts = np.linspace(0, 64, most + 3).astype(int).tolist()
    pieces = [_bits(first, last) for first, last in zip(cuts, cuts[1:])]
    keys = [F.struct(F.lit(n).alias("pieces"), pieces[i].alias("x"), pieces[j].alias("y"))
            for n, (i, j) in enumerate(combinations(range(len(pieces)), 2))]
    far = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(p)))).alias(f"far{i}") for i, p in enumerate(points)]
    table = distinct.select("fingerprint", "island", *far).select("*", F.explode(F.array(*keys)).alias("key"))
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*(F.abs(F.col(f"a.far{i}") - F.col(f"b.far{i}")) for i in range(references)))
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    met = [F.col("a.key") == F.col("b.key"), F.col("a.island") < F.col("b.island"), apart <= most, differing <= most]
    return a.join(b, reduce(Column.__and__, met)).select(
        F.col("a.island").alias("a"), F.col("b.island").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group near-duplicate documents: doc_id, text_hash, fingerprint (a long), group_id and component_id.

    Documents are linked if their fingerprints differ in at most ``MOST_BITS`` bits, and component_id
    is the smallest doc_id that links reach. Null and empty texts have fingerprint 0 and are linked
    like any other. Every row gives a row; a component without any doc_id has a null component_id.
    Equal fingerprints count once, and groups found by their single-run links are compared with other
    groups only, so thousands of near copies don't give millions of pairs.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def islands(nodes: DataFrame, links: DataFrame, by: str, name: str) -> DataFrame:
        groups = components(links, "simhash_links").withColumnRenamed("node", by)
        return nodes.join(groups, by, "left").withColumn(name, F.coalesce("component", by)).drop("component")

    near = stored(islands(distinct, _near_stars(distinct), "fingerprint", "island"), "islands")
    whole = islands(near, near_links(near), "island", "group_id")
    smallest = whole.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    named = stored(whole.select("fingerprint", "group_id").join(smallest, "group_id"), "fingerprint_groups")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group_id", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint in 16 hexadecimal digits and component_id."""
    return near_duplicate_groups(read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or any if none has one."""
    row = ["doc_id", "text_hash"]
    rows = near_duplicate_groups(documents).groupBy("group_id", *row).agg(F.count("*").alias("n"))
    first = rows.groupBy("group_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *row, "n")).alias("first"))
    first = stored(first.select(F.struct(*(f"first.{c}" for c in row)).alias("_key"), "first.n"), "first_of_group")
    keyed = documents.select(whole_row(documents), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("_key"))
    once = keyed.join(first.where("n = 1"), "_key", "left_semi")
    repeated = keyed.join(first.where("n > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).select("_row.*")
