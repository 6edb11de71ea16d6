"""Exact top-k search by inner product over an index that is read from its largest values down."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import read, stored

BLOCK_VECTORS = 4096
TILE_QUERIES = 1024

SEGMENT_SCHEMA = "block int, size int, impact int, ids binary, rows binary, dims binary, vals binary, rest binary"


def scaled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and values, the whole numbers below ``scale`` times each component.

    Vectors that are null or empty or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("values")))


def build_index(vectors: DataFrame, block: int = BLOCK_VECTORS) -> DataFrame:
    """Posting segments of ``vectors`` (vec_id, values) in blocks of about ``block`` vectors.

    A value's impact is its size as a power of two. A segment holds all values of one impact in its
    block: in which row and dimension they are, and for each row the norm of what is smaller.
    """
    ensure_workers_import(vectors.sparkSession)
    blocks = max(1, -(-vectors.count() // block))
    placed = vectors.select("*", F.size("values").alias("size"),
                            (F.monotonically_increasing_id() % blocks).cast("int").alias("block"))

    def segments(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(frame["values"]).astype("i8")
        impacts = np.frexp(np.abs(values).astype(float))[1]
        ids, found = frame["vec_id"].to_numpy("i8").tobytes(), []
        for impact in np.unique(impacts)[::-1].tolist():
            rows, dims = np.nonzero(impacts == impact)
            rest = np.linalg.norm(np.where(impacts < impact, values, 0), axis=1)
            found.append((*key, impact, ids, rows.astype("i4").tobytes(), dims.astype("i4").tobytes(),
                          values[rows, dims].tobytes(), rest.tobytes()))
        return pd.DataFrame(found, columns=["block", "size", "impact", "ids", "rows", "dims", "vals", "rest"])

    return stored(placed.groupBy("block", "size").applyInPandas(segments, SEGMENT_SCHEMA), "impact_index")


def best_of_block(queries: np.ndarray, own: np.ndarray, segments: pd.DataFrame, k: int) -> Iterator[tuple]:
    """For each query row, the ids and scores of its ``k`` best vectors in one block of the index.

    Segments add to all scores from the highest impact down. What is missing is no more than the norm
    of the query times that of the vector's smaller values. Reading stops once this proves that few
    vectors can be among the best; these are scored exactly.
    """
    ids = np.frombuffer(segments["ids"].iloc[0], "i8")
    exact = np.zeros((len(ids), queries.shape[1]), "i8")
    postings = [tuple(np.frombuffer(x, kind) for x, kind in zip(s, ("i4", "i4", "i8", "f8"))) for s in
                segments.sort_values("impact", ascending=False)[["rows", "dims", "vals", "rest"]].itertuples(index=False)]
    for rows, dims, vals, _ in postings:
        exact[rows, dims] = vals
    norms = np.linalg.norm(queries.astype(float), axis=1)[:, None]
    scores = np.zeros((len(queries), len(ids)))
    scores[own[:, None] == ids] = -np.inf
    for rows, dims, vals, rest in postings:
        part = np.zeros(exact.shape)
        part[rows, dims] = vals
        scores += queries @ part.T
        missing = norms * rest * (1 + 1e-9) + 1e-9 * norms
        if len(ids) > k:
            sure = np.partition(scores - missing, len(ids) - k, axis=1)[:, len(ids) - k, None]
            possible = scores + missing >= sure
        else:
            possible = np.ones(scores.shape, bool)
        possible &= scores > -np.inf
        if possible.sum() <= 4 * k * len(queries):
            break
    for query, row in zip(queries, possible):
        members = np.flatnonzero(row)
        found = exact[members] @ query
        first = np.lexsort((ids[members], -found))[:k]
        yield ids[members[first]], found[first]


def top_scores(queries: DataFrame, index: DataFrame, k: int, tile: int = TILE_QUERIES) -> DataFrame:
    """The ``k`` highest inner products of each query with the vectors of ``index``.

    ``queries`` holds vec_id and values, and no vector with the query's own id is a result. Ties go to
    the smaller vec_id. Only vectors of the query's length count. Columns: query_id, rank, vec_id, score.
    Every tile of queries meets every block of the index in a task of its own, which passes on ``k``
    results a query. Of queries that repeat an id one is used, the smallest.
    """
    queries = stored(queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("values").alias("values")), "queries")
    tiles = max(1, -(-queries.count() // tile))
    blocks = index.select((F.col("block") + 0).alias("block"), (F.col("size") + 0).alias("size")).distinct()
    asked = queries.select("*", F.size("values").alias("size"), (F.monotonically_increasing_id() % tiles).cast("int").alias("tile"))
    asked = asked.join(F.broadcast(blocks), "size")  # a row for each block of thousands of vectors
    given = index.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))

    def search(asked: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(segments):
            own = asked["query_id"].to_numpy()
            for query, (ids, scores) in zip(own, best_of_block(np.stack(asked["values"]), own, segments, k)):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    keys = ["tile", "block", "size"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of each embedding whose vec_id is divisible by ``every``, among all others.

    Rows without a vec_id take no part.
    """
    vectors = stored(scaled(read(spark, root, "embeddings").where("vec_id is not null")), "scaled_vectors")
    return top_scores(vectors.where(F.col("vec_id") % every == 0), build_index(vectors), k)
