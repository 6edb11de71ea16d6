"""A stored index of vectors in clusters, which takes new vectors and answers exact and approximate searches.

Under its folder, ``centers`` holds the middle of each cluster, ``vectors`` every vector with its cluster
(``part``) and its angle to the middle, and ``changes`` the ids that later updates replaced or removed. Updates
only add files. Clusters are trained once, on a sample; their number is about the square root of that of
the vectors, so every worker can hold their middles. Vectors of another length than the first build's
main one form a part of their own, by their length below zero.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_workers_import, job_folder, stored
from . import retrieval as R

VECTOR_SCHEMA = "vec_id string, source string, industry string, embedding array<float>, part int, angle double, added_at long"


def _angles(embeddings: pd.Series, centers: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The angles between vectors and the middles of all clusters, for a few vectors at a time."""
    step = max(1, R.SCORES_AT_ONCE // len(centers))
    for start in range(0, len(embeddings), step):
        some = slice(start, start + step)
        yield some, np.arccos(np.clip(R.unit_rows(embeddings.iloc[some]) @ centers.T, -1, 1))


def _placed(vectors: DataFrame, centers: np.ndarray, added_at: int) -> DataFrame:
    """``vectors`` with their nearest cluster and the angle to its middle."""
    shared = vectors.sparkSession.sparkContext.broadcast(centers)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fits = frame["embedding"].map(len) == shared.value.shape[1]
            if not fits.all():
                yield frame[~fits].assign(part=-frame["embedding"][~fits].map(len), angle=0.0, added_at=added_at)
            frame = frame[fits]
            for some, angles in _angles(frame["embedding"], shared.value):
                yield frame.iloc[some].assign(part=angles.argmin(axis=1), angle=angles.min(axis=1), added_at=added_at)

    return vectors.select("vec_id", "source", "industry", "embedding").mapInPandas(place, VECTOR_SCHEMA)


def build_index(corpus: DataFrame, folder: str, clusters: int | None = None, sample_per_cluster: int = 256, seed: int = 7) -> None:
    """Index ``corpus`` (``vec_id, source, industry, embedding``) in the new folder ``folder``.

    Without a direction (null, zero or not finite) a vector is left out. k-means is trained on about
    ``sample_per_cluster`` unit vectors for each of ``clusters`` (by default, the root of their number).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    spark = corpus.sparkSession
    ensure_workers_import(spark)
    vectors = stored(R.searchable(corpus, "vec_id", "source", "industry"), "vectors")
    lengths = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dim, n = lengths or (1, 0)
    wanted = min(clusters or math.isqrt(n), n)
    usual = vectors.filter(F.size("embedding") == dim)
    share = sample_per_cluster * max(wanted, 1) / max(n, 1)
    sample = (usual.sample(share, seed) if share < 1 else usual).select(array_to_vector("embedding").alias("values"))
    sample = stored(Normalizer(inputCol="values", outputCol="features").transform(sample).select("features"), "cluster_sample")
    if wanted > 1:
        centers = np.array(KMeans(k=wanted, seed=seed, maxIter=8, initMode="random").fit(sample).clusterCenters())
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    else:
        centers = np.full((1, dim), 1 / math.sqrt(dim))  # one cluster with everything
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)], "part int, center array<double>") \
        .write.parquet(os.path.join(folder, "centers"))
    spark.createDataFrame([], "vec_id string, changed_at long").write.parquet(os.path.join(folder, "changes"))
    _placed(vectors, centers, 0).write.parquet(os.path.join(folder, "vectors"))


def _centers(spark: SparkSession, folder: str) -> np.ndarray:
    rows = spark.read.parquet(os.path.join(folder, "centers")).orderBy("part").collect()  # the root of the vectors' number
    return np.array([r["center"] for r in rows])


def update_index(spark: SparkSession, folder: str, added: DataFrame, removed: DataFrame | None = None) -> None:
    """Put ``added`` into their nearest clusters and drop the ids in ``removed``; an id that is added again is replaced."""
    now = time.time_ns()
    added = stored(R.searchable(added, "vec_id", "source", "industry"), "added_vectors")
    changed = added.select("vec_id") if removed is None else added.select("vec_id").union(removed.select("vec_id"))
    _placed(added, _centers(spark, folder), now).write.mode("append").parquet(os.path.join(folder, "vectors"))
    changed.distinct().select("vec_id", F.lit(now).alias("changed_at")).write.mode("append").parquet(os.path.join(folder, "changes"))


def indexed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every vector of the index."""
    last = spark.read.parquet(os.path.join(folder, "changes")).groupBy("vec_id").agg(F.max("changed_at").alias("changed_at"))
    vectors = spark.read.schema(VECTOR_SCHEMA).parquet(os.path.join(folder, "vectors"))
    return vectors.join(last, "vec_id", "left").filter(F.col("added_at") >= F.coalesce("changed_at", F.lit(0))).drop("changed_at")


def _probing(questions: DataFrame, centers: np.ndarray, choose: Callable[[pd.DataFrame, np.ndarray], np.ndarray]) -> DataFrame:
    """A row for each question and cluster that ``choose`` marks, given the questions' angles to all clusters."""
    shared = questions.sparkSession.sparkContext.broadcast(centers)
    schema = T.StructType([*(f for f in questions.schema if f.name != "probes"), T.StructField("probes", T.ArrayType(T.IntegerType()))])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fits = frame["embedding"].map(len) == shared.value.shape[1]
            if not fits.all():
                yield frame[~fits].assign(probes=[[-len(e)] for e in frame["embedding"][~fits]])[schema.names]
            frame = frame[fits]
            for some, angles in _angles(frame["embedding"], shared.value):
                part = frame.iloc[some]
                yield part.assign(probes=[np.flatnonzero(row) for row in choose(part, angles)])[schema.names]

    return questions.mapInPandas(run, schema).withColumn("part", F.explode("probes")).drop("probes")


def nearest_clusters(questions: DataFrame, centers: np.ndarray, probes: int) -> DataFrame:
    """Each question with its ``probes`` nearest clusters, one row for each."""
    def choose(part: pd.DataFrame, angles: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(angles, axis=1, kind="stable"), axis=1) < probes

    return _probing(questions, centers, choose)


def clusters_in_reach(questions: DataFrame, centers: np.ndarray, radii: np.ndarray, probed: int) -> DataFrame:
    """Each question with the clusters that may hold a vector as similar as its ``least``, but for the ``probed`` nearest.

    No vector of a cluster is nearer to a question than the angle to its middle less the largest angle inside.
    """
    def choose(part: pd.DataFrame, angles: np.ndarray) -> np.ndarray:
        best = np.cos(np.maximum(angles - radii, 0))
        new = np.argsort(np.argsort(angles, axis=1, kind="stable"), axis=1) >= probed
        return new & (radii >= 0) & (best >= part["least"].to_numpy()[:, None] - 1e-9)

    return _probing(questions, centers, choose)


def search_index(queries: DataFrame, folder: str, k: int, exact: bool = True, min_probes: int = 4) -> DataFrame:
    """The ``k`` most cosine-similar indexed vectors of each question; columns and rules as in ``exact_top_k``.

    A question looks into its nearest clusters first: the root of their number, ``min_probes`` at least. An exact search
    goes on with every cluster whose bound doesn't rule out a better hit, so the result is that of comparing
    all vectors. An approximate one does so only for questions that have fewer than ``k`` hits.
    """
    spark = queries.sparkSession
    ensure_workers_import(spark)
    centers = _centers(spark, folder)
    vectors = stored(indexed_vectors(spark, folder).drop("added_at"), "indexed_vectors")
    questions = stored(R.searchable(queries, "query_id", "industry"), "questions")
    probes = max(min_probes, math.isqrt(len(centers)))
    first = stored(R.search(stored(nearest_clusters(questions, centers, probes), "probing_questions"), vectors, k), "first_hits")
    radii = np.full(len(centers), -1.0)  # below 0: an empty cluster
    for row in vectors.filter("part >= 0").groupBy("part").agg(F.max("angle").alias("radius")).collect():
        radii[row["part"]] = row["radius"] + 1e-7
    least = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    full = F.coalesce(F.col("n") == k, F.lit(False))
    open_questions = questions.join(least, "query_id", "left").withColumn("least", F.when(full, F.col("score")).otherwise(-2.0))
    if not exact:
        open_questions = open_questions.filter(~full)
    open_questions = open_questions.filter(F.size("embedding") == centers.shape[1]).drop("n", "score")
    more = R.search(stored(clusters_in_reach(open_questions, centers, radii, probes).drop("least"), "reaching_questions"), vectors, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("source") != "startup", "vec_id")
    return first.unionByName(more).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def approx_top_k(queries: DataFrame, corpus: DataFrame, k: int, clusters: int | None = None) -> DataFrame:
    """Approximate search of vectors that have no index yet; one is built for this search."""
    folder = job_folder(queries.sparkSession, "vector_index")
    build_index(corpus, folder, clusters)
    return search_index(queries, folder, k, exact=False)
