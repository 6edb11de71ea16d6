"""Startups to recommend to investors, by the vectors of what they funded.

Investors and startup vectors are cut into pieces of a bounded number of rows. A task compares one piece
of each as matrices; the links between its investors and startups come along as rows of their own, so an
investor with very many links is spread over as many tasks as the startups are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import, stored
from .retrieval import SCORES_AT_ONCE, VECTORS_PER_TASK, searchable, unit_rows

FUNDED = "Funded"
# Fewer than in a search, as a task also keeps a table of the links between its investors and startups.
QUESTIONS_PER_TASK = 2048


def startup_vectors(startups: DataFrame, vector_store: DataFrame, dimensions: int = 384) -> DataFrame:
    """The usable vectors of every startup, scaled to length 1: startup_id and embedding.

    A vector belongs to all startups of exactly its name. One of another length than ``dimensions``,
    without direction or with a value that isn't finite is left out.
    """
    rows = searchable(vector_store.filter(F.col("corpus") == "startup"), "startup_name").filter(F.size("embedding") == dimensions)
    rows = rows.select("startup_name", array_to_vector(F.col("embedding").cast("array<double>")).alias("values"))
    unit = Normalizer(inputCol="values", outputCol="unit").transform(rows).select("startup_name", vector_to_array("unit").alias("embedding"))
    return startups.select("startup_id", "startup_name").distinct().join(unit, "startup_name").select("startup_id", "embedding")


def investor_profiles(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """The sum of all vectors of the startups that each investor funded: investor_id and embedding."""
    funded = links.filter(F.col("status") == FUNDED).select("investor_id", "startup_id").distinct()
    total = Summarizer.sum(array_to_vector("embedding"))
    return funded.join(vectors, "startup_id").groupBy("investor_id").agg(vector_to_array(total).alias("embedding"))


def _best_of_piece(n: int):
    """The function for one task: the best ``n`` startups of its piece for each of its investors."""
    def run(left: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = {"investor_id": [], "startup_id": [], "score": []}
        linked = left["embedding"].isna()
        profiles, links = left[~linked], left[linked]
        if len(profiles) and len(vectors):
            vectors = vectors.sort_values("startup_id")
            ids, first = np.unique(vectors["startup_id"].to_numpy(), return_index=True)
            asked, given = unit_rows(profiles["embedding"]), unit_rows(vectors["embedding"])
            investors = profiles["investor_id"].to_numpy()
            known = np.zeros((len(investors), len(ids)), bool)
            known[pd.Index(investors).get_indexer(links["investor_id"]), np.searchsorted(ids, links["startup_id"].astype("int64"))] = True
            step = max(1, SCORES_AT_ONCE // len(given))
            for start in range(0, len(asked), step):
                part = slice(start, start + step)
                scores = np.maximum.reduceat(asked[part] @ given.T, first, axis=1).round(6)
                scores[known[part]] = -np.inf
                least = np.partition(scores, -n, axis=1)[:, -n, None] if len(ids) > n else -np.inf
                for investor, row, near in zip(investors[part], scores, (scores >= least) & (scores > -np.inf)):
                    near = np.flatnonzero(near)  # in order of startup_id, which settles ties
                    best = near[np.argsort(-row[near], kind="stable")[:n]]
                    found["investor_id"].extend([investor] * len(best))
                    found["startup_id"].extend(ids[best])
                    found["score"].extend(row[best])
        return pd.DataFrame(found, dtype=object).astype({"investor_id": "int64", "startup_id": "int64", "score": "float64"})
    return run


def investor_matches(links: DataFrame, startups: DataFrame, vector_store: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` startups closest to what each investor funded, among those not linked to them.

    A startup's score is the best cosine of its vectors, to six decimals; equal scores go by startup_id.
    Investors who funded no startup with a vector get no rows.
    """
    ensure_workers_import(startups.sparkSession)
    vectors = stored(startup_vectors(startups, vector_store), "startup_vectors")
    profiles = stored(searchable(investor_profiles(links.filter("investor_id IS NOT NULL"), vectors), "investor_id"), "investor_profiles")
    tiles, blocks = 1 + profiles.count() // QUESTIONS_PER_TASK, 1 + vectors.count() // VECTORS_PER_TASK
    tile = F.pmod(F.xxhash64("investor_id"), F.lit(tiles)).alias("tile")
    # Copies of a vector share a block, so a startup's many copies don't multiply its links.
    placed = vectors.distinct().select(F.pmod(F.xxhash64("startup_id", "embedding"), F.lit(blocks)).alias("block"), "startup_id", "embedding")
    placed = stored(placed, "placed_vectors")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    asked = profiles.select(tile, "investor_id", F.lit(None).cast("long").alias("startup_id"), "embedding").select("*", every_block)
    known = links.select("investor_id", "startup_id").distinct().join(profiles.select("investor_id"), "investor_id", "left_semi") \
        .join(placed.select("startup_id", "block").distinct(), "startup_id") \
        .select(tile, "investor_id", "startup_id", F.lit(None).cast("array<double>").alias("embedding"), "block")
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile")
    found = asked.unionByName(known).groupBy("tile", "block").cogroup(placed.select("*", every_tile).groupBy("tile", "block")) \
        .applyInPandas(_best_of_piece(n), "investor_id long, startup_id long, score double")
    best = found.groupBy("investor_id", "startup_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("investor_id").orderBy(F.desc("score"), "startup_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= n).select("investor_id", "rank", "startup_id", "score")
