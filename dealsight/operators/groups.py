"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame, job: str) -> DataFrame:
    """Groups of linked ids: ``node`` and ``component``, the smallest id that it reaches.

    ``links`` has two ids a row, ``a`` and ``b``. Ids without a link to another are left out. Large
    and small stars take turns: every id hands its larger neighbours, then its smaller ones, to the
    smallest id that it knows, until each group is one star. An id's neighbours are never gathered;
    a minimum and a join do it, and Spark splits the join where one id has very many.
    """
    def marked(edges: DataFrame) -> tuple:
        edges = stored(edges.distinct(), job)
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, mark = marked(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges, after = marked(small)
        if after == mark:
            break
        mark = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
