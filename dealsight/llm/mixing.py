"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, stored, whole_row

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
HALF_LEAD = 500  # words of a document that has half the greatest lead over short ones

# Ranks are cut at one of 2^24 places, found in two steps of 2^12, so no step sorts a source's rows.
STEPS = 4096


def word_count(text: str) -> Column:
    """The words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_lead(size: Column) -> Column:
    """How far a document's length favours it, in thousandths: 0 without words, near 1000 for very long texts.

    A whole number, so sums over a source don't depend on the order of its rows.
    """
    return F.floor(size * 1000 / (size + HALF_LEAD))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """What each source gives to the mix: source, source_size, target and lead.

    ``sizes`` holds source and size. The sources, by code point and null last, have ``weights`` in
    turn. They split ``share`` times all sizes by weight, but none gives more than ``most`` times its
    own size; the others split by weight what it can't give. ``lead`` is the mean ``length_lead``
    over the source's words.
    """
    lead = F.try_divide(F.sum(F.col("size") * length_lead(F.col("size"))), F.sum("size"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.coalesce(lead, F.lit(0.0)).alias("lead"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # In order of limit a unit of weight, the sources that reach their limits come first. A source does
    # if an equal split of what the earlier ones leave would give it its limit or more.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    sources = (sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
               .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight")))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source", "level"))).over(everything)
    return sources.withColumn("rest", rest["level"]).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("rest") * F.col("weight")).alias("target"), "lead")


def inclusion_chance() -> Column:
    """A document's own chance of one more copy, from its ``size`` and its source's ``chance`` and ``lead``.

    Long documents, which hold more connected text, have a higher chance than short ones. The chances
    stay between 0 and 1, and the words expected are ``chance`` times the source's words.
    """
    room = F.least(F.col("chance"), 1 - F.col("chance"))
    return F.col("chance") + room * (length_lead(F.col("size")) - F.col("lead")) / 1000


def pareto_place(doc_id: str, chance: Column, seed: int) -> Column:
    """A document's place in the sampling order, from 0 up to ``STEPS`` squared.

    The rank is the odds of a random number, fixed by id and seed, over the odds of being taken. Its
    own odds, rank / (1 + rank), run from 0 to 1 and keep the order.
    """
    drawn = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(2**48)) + 0.5) / 2.0**48
    rank = drawn / (1 - drawn) * (1 - chance) / F.greatest(chance, F.lit(1e-12))
    return F.least(F.floor(rank / (1 + rank) * STEPS * STEPS), F.lit(STEPS * STEPS - 1)).cast("long")


def _cut(places: DataFrame, step: Column, needed: Column) -> DataFrame:
    """Per source, the first step whose words bring the sum to ``needed``, and the sums around it."""
    to_here = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = (places.groupBy("source", "needed", step.alias("step")).agg(F.sum("size").alias("n"))
             .withColumn("up_to", F.sum("n").over(to_here)))
    return steps.where(F.col("up_to") >= needed).groupBy("source").agg(
        F.min(F.struct("step", (F.col("up_to") - F.col("n")).alias("before"), "up_to")).alias("cut"))


def sampling_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How each source is taken: source, certain, chance, lead, cut, source_size and target.

    Every document is taken ``certain`` times. It is taken once more, with a chance of its own around
    ``chance``, if its place in the sampling order is at most ``cut``. The cut lies where the words
    taken come nearest to the target. ``sizes`` holds doc_id, source and size.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("certain", F.floor(ratio).cast("int")).withColumn("chance", ratio - F.col("certain"))
            .withColumn("needed", F.col("chance") * F.col("source_size"))
            .withColumn("source", F.struct("source")))  # a struct is never null, so null sources join too
    places = (sizes.withColumn("source", F.struct("source")).join(plan.where("needed > 0"), "source")
              .select("source", "size", "needed", pareto_place("doc_id", inclusion_chance(), seed).alias("place")))
    coarse = _cut(places, F.floor(F.col("place") / STEPS), F.col("needed"))
    inside = (places.join(coarse, "source").where(F.floor(F.col("place") / STEPS) == F.col("cut.step"))
              .select("source", "size", "place", (F.col("needed") - F.col("cut.before")).alias("needed")))
    fine = _cut(inside, F.col("place"), F.col("needed")).join(
        inside.groupBy("source").agg(F.first("needed").alias("left")), "source")
    nearer_without = F.col("left") - F.col("cut.before") < F.col("cut.up_to") - F.col("left")
    fine = fine.select("source", (F.col("cut.step") - nearer_without.cast("int")).alias("cut"))
    return (plan.join(fine, "source", "left")
            .select("source.source", "certain", "chance", "lead", F.coalesce("cut", F.lit(-1)).alias("cut"), "source_size", "target"))


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add what ``plan`` says of a document's source, and ``copies``, how often the mix takes it.

    ``documents`` holds doc_id, source and size.
    """
    plan = plan.withColumn("_source", F.struct("source")).drop("source")
    more = pareto_place("doc_id", inclusion_chance(), seed) <= F.col("cut")
    return (documents.withColumn("_source", F.struct("source")).join(plan, "_source").drop("_source")
            .withColumn("copies", F.col("certain") + more.cast("int")))


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", word_count("text").alias("size")), "word_counts")


def mix_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Equal rows are taken alike, and so are rows that share a source, a doc_id and a number of words.
    Texts are taken whole, however long. An empty table gives an empty mix.
    """
    sizes = _sizes(documents)
    plan = stored(sampling_plan(sizes, source_targets(sizes), seed), "mix_plan")
    taken = with_copies(documents.select("doc_id", "source", word_count("text").alias("size"), whole_row(documents)), plan, seed)
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mixed_sizes(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken and source.

    Sizes are words. A null text has none, and an empty table gives an empty result.
    """
    sizes = _sizes(read(spark, root, "documents"))
    plan = stored(sampling_plan(sizes, source_targets(sizes), seed), "mix_plan")
    return with_copies(sizes, plan, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
