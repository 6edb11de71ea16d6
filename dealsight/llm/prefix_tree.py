"""Conversations as a tree of shared beginnings, with totals of every subtree by parallel tree contraction."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import stored

IDS_A_ROW = 1024
NO_IDS = hashlib.sha256().hexdigest()


def in_order(turns: DataFrame, *values: Column | str) -> DataFrame:
    """``values`` of all turns, with ``conv_id``, ``depth`` (from 1 in each conversation) and ``run``.

    Turns are in order of ``turn``, null first, then of role and text. They are sorted as a whole, so a
    conversation of any length is spread over tasks; ``run`` names the sorted part that holds a turn.
    A null role or text counts as empty, and rows without a ``conv_id`` are left out.
    """
    order = ["conv_id", "turn", "role", "text", "_copy"]
    placed = (turns.where("conv_id is not null")
              .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
                      F.monotonically_increasing_id().alias("_copy"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", F.monotonically_increasing_id().alias("_at"), *values))
    placed = stored(placed, "ordered_turns").withColumn("run", F.shiftright("_at", 33))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("conv_id", "run").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
            .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    return (placed.join(runs, ["conv_id", "run"])
            .withColumn("depth", F.col("_at") - F.col("_first") + F.col("_before") + 1).drop("_at", "_first", "_before"))


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, its key ``a``, ``b``, that of the one before, and size.

    Equal beginnings have equal keys: 128 bits, joined by exclusive or from digests of the turns and
    their places. So a long conversation's keys come from those of its parts. ``size`` is the
    number of characters of the last text.
    """
    x, y = (F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in ((1, "x"), (2, "y")))
    rows = stored(in_order(turns, x, y, F.char_length("text").cast("long").alias("size"))
                  .withColumns({"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("depth", "y", "x")})
                  .drop("x", "y"), "turn_digests")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "run", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in "ab"))
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = {c: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"_{c}")) for c in "ab"}
    return (rows.join(runs, ["conv_id", "run"])
            .select("conv_id", "depth", "size", *(k.alias(c) for c, k in keys.items()),
                    *(k.bitwiseXOR(F.col(c)).alias(f"up_{c}") for c, k in keys.items())))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sums of ``values`` over the subtree of every node, by contracting the tree in rounds.

    ``tree`` is a stored table of id, parent (null at a root), depth, kids (how many children) and the
    values. Each round rakes all leaves into their parents, then takes out every other node
    of chains with one child each, so even a single long chain is gone after a number of rounds that
    grows with the logarithm of its length. Then the rounds are undone: a node that was taken out has the
    total of the child that stayed, and what lay between.
    """
    def coin(node: str, depth: str, turn: int) -> Column:
        """Heads for every other node of a chain: by the bits of the depth first, then by chance."""
        return F.shiftright(depth, turn).bitwiseAND(1) == 1 if turn < depths else F.xxhash64(F.lit(turn), node) % 2 == 0

    depths = (tree.agg(F.max("depth")).first()[0] or 0).bit_length()
    live = tree.select("id", "parent", "depth", "kids", *values, *(F.lit(0).cast("long").alias(f"over_{v}") for v in values))
    rounds = []
    while not live.isEmpty():
        leaf = F.col("kids") == 0
        gains = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count_if(~leaf).alias("kids"), F.min(F.when(~leaf, F.struct("id", "depth"))).alias("kid"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"over_{v}"))), F.lit(0)).alias(f"new_{v}") for v in values))
        inner = live.where(~leaf).drop("kids").join(gains, "id").withColumns({v: F.col(v) + F.col(f"new_{v}") for v in values})
        out = ((F.col("kids") == 1) & F.col("parent").isNotNull() & coin("id", "depth", len(rounds))
               & ~coin("kid.id", "kid.depth", len(rounds)))
        gone = inner.where(out).select(
            F.col("kid.id").alias("id"), F.col("id").alias("gone"), F.col("parent").alias("gone_parent"),
            *(F.col(v).alias(f"gone_{v}") for v in values), *(F.col(f"over_{v}").alias(f"gone_over_{v}") for v in values))
        kept = stored(inner.where(~out).join(gone, "id", "left"), "contracted_tree")
        rounds.append((live.where(leaf).select("id", *values), kept.where("gone is not null").select(
            "id", "gone", *((F.col(f"over_{v}") + F.col(f"gone_{v}")).alias(f"more_{v}") for v in values))))
        taken = F.col("gone").isNotNull()
        live = kept.select(
            "id", F.when(taken, F.col("gone_parent")).otherwise(F.col("parent")).alias("parent"), "depth", "kids", *values,
            *((F.col(f"over_{v}") + F.when(taken, F.col(f"gone_{v}") + F.col(f"gone_over_{v}")).otherwise(0)).alias(f"over_{v}")
              for v in values))
    totals = tree.select("id", *values).limit(0)
    for leaves, chains in reversed(rounds):
        undone = chains.join(totals, "id").select(F.col("gone").alias("id"), *(
            (F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))
        totals = stored(totals.union(undone).union(leaves), "subtree_totals")
    return totals


def id_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of each ``a``, ``b``: ascending, in decimal, joined by commas.

    Ids are sorted over all tasks and joined by the thousand; only these texts of one key meet, one after another.
    """
    ensure_workers_import(ends.sparkSession)
    order = ["a", "b", "conv_id"]
    lines = (stored(ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "conversation_ends")
             .groupBy("a", "b", F.floor(F.col("at") / IDS_A_ROW).alias("at"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, found = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
                if (a, b) == key:
                    found.update(b",")
                else:
                    if key:
                        done.append((*key, found.hexdigest()))
                    key, found = (a, b), hashlib.sha256()
                found.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, found.hexdigest())], columns=["a", "b", "ends_sha256"])

    return lines.repartition("a", "b").sortWithinPartitions("a", "b", "at").mapInPandas(
        digest, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all distinct beginnings of conversations; one row for each node.

    ``turns`` has conv_id, turn, role and text; see ``in_order`` for nulls and ties. ``conversations``
    may name more conversations by ``conv_id``, such as those without a turn. A node is a sequence of
    turns that some conversation begins with; the root, at depth 0, has none. No conversation gives no node.

    Columns: conv_id (the smallest that begins so) and depth, which name the node; parent_conv_id (null
    at the root); n_convs, n_children and n_leaves; saved_tokens, the characters that needn't be computed again if
    shared beginnings are kept, summed over the subtree; ends_sha256, the digest of the ids of the
    conversations that end here.
    """
    seen = stored(beginnings(turns), "beginnings")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    ends = ids.join(seen.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")), "conv_id", "left")
    roots = ids.selectExpr("conv_id", "0L depth", "0L size", "0L a", "0L b", "cast(null as long) up_a", "cast(null as long) up_b")
    nodes = seen.unionByName(roots).groupBy("depth", "a", "b").agg(
        F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("conv_id", "size", "up_a", "up_b")))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "tree_nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(above, ["depth", "up_a", "up_b"], "left"), "tree_parents")
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
    nodes = stored(nodes.join(kids, "id", "left").withColumns({
        "kids": F.coalesce("kids", F.lit(0)), "n_leaves": F.col("kids").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}), "tree")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    digests = id_digests(ends.select("conv_id", *(F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in "ab")))
    return nodes.drop("n_leaves", "saved_tokens").join(totals, "id").join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
