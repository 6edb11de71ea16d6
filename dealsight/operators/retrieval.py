"""Cosine top-k search of question vectors over the vector corpora.

Questions and vectors are both cut into pieces of a bounded number of rows, and every
piece of questions meets every piece of vectors in a task of its own. The task
multiplies them as matrices, a few questions at a time, and passes on its best k per
question; a ``row_number() <= k``, which Spark also applies before the shuffle, merges
them. No pair of question and vector is ever a row, and none passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import, stored

# Each side is copied once for every piece of the other, so larger pieces mean fewer copies.
QUESTIONS_PER_TASK = 8192
VECTORS_PER_TASK = 8192
SCORES_AT_ONCE = 1_000_000

HIT_SCHEMA = "query_id long, source string, vec_id string, score double"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Equal-length vectors as the rows of a matrix, in double precision and scaled to length 1."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def searchable(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose vector has a direction: not null, only finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select(*columns, "embedding").filter(finite & F.exists("embedding", lambda x: x != 0))


def _best_of_piece(k: int):
    """The function for one task: the best ``k`` of its vectors for each of its questions."""
    def run(questions: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "source": [], "vec_id": [], "score": []}
        if len(questions) and len(vectors):
            # In this order a stable sort by score settles ties: startups first, then the smaller vec_id.
            vectors = vectors.assign(_report=vectors["source"] != "startup").sort_values(["_report", "vec_id"])
            given = unit_rows(vectors["embedding"])
            codes = pd.factorize(pd.concat([questions["industry"], vectors["industry"]]))[0]
            wanted, has = codes[:len(questions), None], codes[len(questions):]
            ids, sources, names = (x.to_numpy() for x in (questions["query_id"], vectors["source"], vectors["vec_id"]))
            step = max(1, SCORES_AT_ONCE // len(given))
            for start in range(0, len(questions), step):
                part = slice(start, start + step)
                asked = unit_rows(questions["embedding"].iloc[part])
                scores = np.where((wanted[part] < 0) | (wanted[part] == has), asked @ given.T, -np.inf)
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(given) > k else -np.inf
                # A matrix product may round equal vectors differently, so those near the limit are summed again.
                for query_id, question, near in zip(ids[part], asked, (scores >= least - 1e-9) & (scores > -np.inf)):
                    near = np.flatnonzero(near)
                    exact = (given[near] * question).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    found["query_id"].extend([query_id] * len(best))
                    found["source"].extend(sources[near[best]])
                    found["vec_id"].extend(names[near[best]])
                    found["score"].extend(exact[best])
        return pd.DataFrame(found, dtype=object).astype({"query_id": "int64", "score": "float64"})
    return run


def search(questions: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The best ``k`` vectors of each question among those of the same ``part``, ranked.

    Both sides are stored tables. A part with many rows, on either side, is cut into pieces.
    """
    def pieces(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.count("*").alias(f"{name}_rows")).withColumn(name, F.ceil(F.col(f"{name}_rows") / size))

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one piece of its own side, copied to all pieces of the other."""
        copies = rows.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(grid), "part") \
            .withColumn(own, F.pmod(F.xxhash64("_row"), own)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("_row")
        return copies.repartition(tasks, *keys) if tasks > usual_tasks else copies

    # A row for each part. A sorted join by part would bring all rows of a part into one task.
    sizes = stored(pieces(questions, QUESTIONS_PER_TASK, "tile").join(pieces(vectors, VECTORS_PER_TASK, "block"), "part"), "pieces")
    grid = sizes.select("part", "tile", "block")
    copied = sizes.agg(F.sum(F.expr("tile_rows * block + block_rows * tile"))).first()[0] or 0
    tasks, usual_tasks = 1 + copied // VECTORS_PER_TASK, int(questions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["part", "tile", "block"]
    hits = placed(questions, "tile", "block").groupBy(*keys).cogroup(placed(vectors, "block", "tile").groupBy(*keys)) \
        .applyInPandas(_best_of_piece(k), HIT_SCHEMA)
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("source") != "startup", "vec_id")
    return hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "source", "vec_id", "score")


def exact_top_k(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Exact cosine top ``k`` per question over ``corpus`` (``vec_id, source, industry, embedding``).

    ``queries`` has ``query_id, industry, embedding``. A question's industry, when
    set, restricts candidates to that exact industry; vectors of another length,
    of zero norm or with null or non-finite components are never hits. Ties are
    broken by source (startups first), then vec_id. Result: ``query_id, rank,
    source, vec_id, score``.
    """
    ensure_workers_import(queries.sparkSession)
    part = F.size("embedding").alias("part")
    q = stored(searchable(queries, "query_id", "industry").select("*", part), "questions")
    c = stored(searchable(corpus, "vec_id", "source", "industry").select("*", part), "vectors")
    return search(q, c, k)


def corpus_vectors(vector_store: DataFrame, corpus: str | None = None) -> DataFrame:
    """Vectors of one corpus (or both) in the shape ``exact_top_k`` expects."""
    v = vector_store if corpus is None else vector_store.filter(F.col("corpus") == corpus)
    return v.select("vec_id", F.col("corpus").alias("source"), "industry", "embedding")


# ---------------------------------------------------------------- answer context

NO_TEXT = "No content available"


def hit_source_counts(hits: DataFrame) -> DataFrame:
    """Per question: total hits, startup and report hits, and the sources present (startup first)."""
    s = F.count_if(F.col("source") == "startup").cast("int")
    r = F.count_if(F.col("source") == "report").cast("int")
    counts = hits.groupBy("query_id").agg(s.alias("startup_count"), r.alias("report_count"))
    sources = F.array_compact(F.array(F.when(F.col("startup_count") > 0, F.lit("startup")),
                                      F.when(F.col("report_count") > 0, F.lit("report"))))
    return counts.select("query_id", (F.col("startup_count") + F.col("report_count")).alias("total"),
                         "startup_count", "report_count", sources.alias("sources"))


def hit_block(rank, source, name, industry, year, text):
    """The numbered context block of one hit."""
    def miss(c, default):
        return F.coalesce(c, F.lit(default))

    startup = F.concat(F.lit("Result #"), rank.cast("string"), F.lit(" (Startup): "), miss(name, "Unnamed Startup"),
                       F.lit("\nIndustry: "), miss(industry, "Unknown"), F.lit("\nContent: "), miss(text, NO_TEXT),
                       F.lit("\n"))
    report = F.concat(F.lit("Result #"), rank.cast("string"), F.lit(" (Industry Report): Untitled Report"),
                      F.lit("\nIndustry: "), miss(industry, "Unknown"), F.lit("\nYear: "), miss(year, "Unknown"),
                      F.lit("\nContent: "), miss(text, NO_TEXT), F.lit("\n"))
    return F.when(source == "startup", startup).otherwise(report)


def retrieval_context(hits: DataFrame, vector_store: DataFrame) -> DataFrame:
    """Per question with hits: a header with source counts, then one numbered block per hit."""
    meta = vector_store.select("vec_id", "startup_name", F.col("industry").alias("_ind"), "year", "text")
    h = hits.join(meta, "vec_id", "left")
    block = hit_block(F.col("rank"), F.col("source"), F.col("startup_name"), F.col("_ind"), F.col("year"),
                      F.col("text"))
    gathered = h.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), block.alias("b")))).alias("_blocks"),
        F.count_if(F.col("source") == "startup").alias("_s"), F.count_if(F.col("source") == "report").alias("_r"))
    s, r = F.col("_s").cast("string"), F.col("_r").cast("string")
    header = F.when((F.col("_s") > 0) & (F.col("_r") > 0), F.concat(
        F.lit("The following information comes from both startup data ("), s,
        F.lit(" results) and industry reports ("), r, F.lit(" results):"))) \
        .when(F.col("_s") > 0, F.concat(F.lit("The following information comes from startup data ("), s,
                                        F.lit(" results):"))) \
        .otherwise(F.concat(F.lit("The following information comes from industry reports ("), r,
                            F.lit(" results):")))
    body = F.array_join(F.transform(F.col("_blocks"), lambda x: x["b"]), "\n\n")
    return gathered.select("query_id", F.concat(header, F.lit("\n\n"), body).alias("context"))


BLANK_REPLY = "Please enter a question about startups or industry trends."
NO_HITS_REPLY = ("I don't have any information about that in my database. "
                 "Please try asking about a different startup or topic.")


def question_gate(questions: DataFrame, hits: DataFrame, stop_phrases: tuple[str, ...] = ()) -> DataFrame:
    """Classify every question as ``blank``, ``no_hits`` or ``ok`` with the fixed replies."""
    from ..functions.parsing import strip_ws

    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    q = questions.select("query_id", strip_ws(F.col("text")).alias("query")).join(counts, "query_id", "left")
    blank = (F.col("query") == "") | F.col("query").isNull()
    if stop_phrases:
        blank = blank | F.lower(F.col("query")).isin(*[p.lower() for p in stop_phrases])
    n = F.coalesce(F.col("_n"), F.lit(0))
    outcome = F.when(blank, "blank").when(n == 0, "no_hits").otherwise("ok")
    reply = F.when(blank, F.lit(BLANK_REPLY)).when(n == 0, F.lit(NO_HITS_REPLY))
    return q.select("query_id", "query", outcome.alias("outcome"), reply.alias("reply"),
                    F.when(outcome == "ok", n).otherwise(F.lit(0)).alias("results_count"))
