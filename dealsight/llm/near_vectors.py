"""Near-duplicate embeddings: cosines summed from the leading principal components down."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import components, read, stored

THRESHOLD = 0.93
BLOCK_VECTORS = 2048
STEP = 16


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The principal axes of ``vectors`` (embedding), one a column, leading first.

    They come from the vectors of the most frequent length. Too few of them give an empty matrix.
    """
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None or sizes["count"] < 2:
        return np.zeros((0, 0))
    same = vectors.where(F.size("embedding") == sizes["size"]).select(array_to_vector("embedding").alias("v"))
    return PCA(k=sizes["size"], inputCol="v", outputCol="p").fit(same).pc.toArray()


def matches(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``.

    Components along the leading axes are summed first. What the others add is at most the product of
    their norms; rows without a partner that can still reach the threshold drop out.
    """
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    turned = [x @ axes if len(axes) == x.shape[1] else x for x in unit]
    rows, columns = np.arange(len(a)), np.arange(len(b))
    sums = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], STEP):
        sums += turned[0][rows, at:at + STEP] @ turned[1][columns, at:at + STEP].T
        rest = [np.linalg.norm(x[kept, at + STEP:], axis=1) for x, kept in zip(turned, (rows, columns))]
        able = sums + np.outer(*rest) >= threshold - 1e-9
        left, right = able.any(axis=1), able.any(axis=0)
        rows, columns, sums = rows[left], columns[right], sums[np.ix_(left, right)]
    found = np.zeros((len(a), len(b)), bool)
    near = sums >= threshold
    for i, j in np.argwhere(np.abs(sums - threshold) < 1e-9):  # turning the axes may have rounded across the threshold
        near[i, j] = unit[0][rows[i]] @ unit[1][columns[j]] >= threshold
    found[np.ix_(rows, columns)] = near
    return found


def _groups(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of ``found``, the smallest id that its links reach."""
    top = np.iinfo("i8").max
    while True:
        new_right = np.minimum(right, np.where(found, left[:, None], top).min(axis=0))
        new_left = np.minimum(left, np.where(found, new_right, top).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK_VECTORS) -> DataFrame:
    """Link embeddings of one label whose cosine is at least ``threshold``.

    Columns: vec_id, n_links, component_id (the smallest vec_id that links reach) and kept. A vector
    that is null, empty or zero, holds a null or non-finite component or has no label links with
    nothing, nor do vectors of different lengths. Equal vectors are compared once and count as often
    as they occur. Each label is cut into blocks of about ``block`` vectors; each pair of blocks is a
    task, which passes on sums and groups, not pairs.
    """
    ensure_workers_import(embeddings.sparkSession)
    double = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: F.coalesce(x != 0, F.lit(False))), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.struct(F.col("label"), double.alias("embedding"))).alias("key"))
    distinct = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    axes = principal_axes(distinct.select("key.embedding"))

    group = ["label", "size"]
    vectors = distinct.select("node", "copies", "key.*", F.size("key.embedding").alias("size"))
    blocks = vectors.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tiled = (vectors.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        low, high = key[2:]
        a = tile[tile["own"] == low]
        b = tile[tile["own"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="i8")
        found = matches(np.stack(a["embedding"]), np.stack(b["embedding"]), axes, threshold)
        if low == high:
            np.fill_diagonal(found, False)
        roots = _groups(found, a["node"].to_numpy(), b["node"].to_numpy())
        sides = [pd.DataFrame({"node": x["node"], "links": hits @ y["copies"].to_numpy(), "root": root})
                 for x, y, hits, root in ((a, b, found, roots[0]), (b, a, found.T, roots[1]))]
        both = pd.concat(sides[:1] if low == high else sides)
        return both[both["links"] > 0]

    found = stored(tiled.select("node", "copies", "embedding", "own", *group, "low", "high")
                   .groupBy(*group, "low", "high").applyInPandas(compare, "node long, links long, root long"), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector_groups")
    named = (distinct.join(links, "node", "left").join(joined, "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "group").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id and kept."""
    return near_vectors(read(spark, root, "embeddings"))
