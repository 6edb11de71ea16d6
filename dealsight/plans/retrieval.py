"""Question retrieval jobs: vector search over both corpora and the answer context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retrieval as R
from ..operators import vector_index as IX
from ..session import checkpoint_root
from ..tables import Tables

HITS_PER_QUESTION = 8


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).questions.select("query_id", "industry", "embedding", "text")


def _relevant(hits: DataFrame, min_score: float | None) -> DataFrame:
    return hits if min_score is None else hits.filter(F.col("score") >= min_score)


def vector_top_k(spark: SparkSession, root: str, corpus: str = "report", k: int = 5, min_score: float | None = None) -> DataFrame:
    """The k most cosine-similar vectors of one corpus for every question, without those that score below ``min_score``."""
    t = Tables(spark, root)
    hits = R.exact_top_k(_questions(spark, root), R.corpus_vectors(t.vector_store, corpus), k)
    return _relevant(hits, min_score).select("query_id", "rank", "vec_id", "score")


def federated_top_k(spark: SparkSession, root: str, k: int = HITS_PER_QUESTION, index: str | None = None,
                    min_score: float | None = None) -> DataFrame:
    """The k best hits over both corpora for every question, startups winning ties, none below ``min_score``.

    With a stored ``index`` of the vectors (see ``operators.vector_index``), clusters that can't hold a hit are skipped.
    """
    if index:
        return _relevant(IX.search_index(_questions(spark, root), index, k), min_score)
    t = Tables(spark, root)
    return _relevant(R.exact_top_k(_questions(spark, root), R.corpus_vectors(t.vector_store), k), min_score)


def _hits(spark: SparkSession, root: str) -> DataFrame:
    """Federated hits, materialised once because several results read them."""
    checkpoint_root(spark)
    return federated_top_k(spark, root).checkpoint(eager=True)


def hit_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hit counts by source for every question with hits."""
    return R.hit_source_counts(federated_top_k(spark, root))


def retrieval_context(spark: SparkSession, root: str) -> DataFrame:
    """The answer context of every question with hits."""
    return R.retrieval_context(federated_top_k(spark, root), Tables(spark, root).vector_store)


def question_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every question classified as blank, without hits, or ready."""
    return R.question_gate(Tables(spark, root).questions, federated_top_k(spark, root))


def question_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Gate, hit counts and answer context for every question."""
    hits = _hits(spark, root)
    gate = R.question_gate(Tables(spark, root).questions, hits)
    counts = R.hit_source_counts(hits).select("query_id", "startup_count", "report_count")
    context = R.retrieval_context(hits, Tables(spark, root).vector_store)
    ok = F.col("outcome") == "ok"
    out = gate.join(counts, "query_id", "left").join(context, "query_id", "left")
    return out.select("query_id", "outcome", "reply", "results_count",
                      F.when(ok, F.coalesce("startup_count", F.lit(0))).otherwise(F.lit(0)).alias("startup_count"),
                      F.when(ok, F.coalesce("report_count", F.lit(0))).otherwise(F.lit(0)).alias("report_count"),
                      F.when(ok, F.col("context")).alias("context"))


# ---------------------------------------------------------------- DuckDB reference SQL

_SCORES_SQL = (
    "WITH q AS (SELECT query_id, industry, embedding::DOUBLE[] AS e FROM questions WHERE embedding IS NOT NULL), "
    "v AS (SELECT vec_id, corpus, industry, embedding::DOUBLE[] AS e FROM vector_store), "
    "s AS (SELECT q.query_id, v.vec_id, v.corpus AS source, list_dot_product(q.e, v.e) / "
    "(sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(v.e, v.e))) AS score FROM q JOIN v "
    "ON len(q.e) = len(v.e) AND (q.industry IS NULL OR q.industry = v.industry) "
    "WHERE list_dot_product(q.e, q.e) > 0 AND list_dot_product(v.e, v.e) > 0 {extra}) ")

VECTOR_TOP_K_SQL = (
    _SCORES_SQL.format(extra="AND v.corpus = 'report'") +
    "SELECT query_id, rank, vec_id, score FROM (SELECT *, CAST(row_number() OVER (PARTITION BY query_id "
    "ORDER BY score DESC, vec_id) AS INT) AS rank FROM s) WHERE rank <= 5")

FEDERATED_TOP_K_SQL = (
    _SCORES_SQL.format(extra="") +
    "SELECT query_id, rank, source, vec_id, score FROM (SELECT *, CAST(row_number() OVER (PARTITION BY query_id "
    "ORDER BY score DESC, CASE source WHEN 'startup' THEN 0 ELSE 1 END, vec_id) AS INT) AS rank FROM s) "
    "WHERE rank <= 8")

HIT_SOURCE_COUNTS_SQL = (
    f"WITH h AS ({FEDERATED_TOP_K_SQL}) SELECT query_id, CAST(count(*) AS INT) AS total, "
    "CAST(count(*) FILTER (WHERE source = 'startup') AS INT) AS startup_count, "
    "CAST(count(*) FILTER (WHERE source = 'report') AS INT) AS report_count, "
    "list_filter([CASE WHEN count(*) FILTER (WHERE source = 'startup') > 0 THEN 'startup' END, "
    "CASE WHEN count(*) FILTER (WHERE source = 'report') > 0 THEN 'report' END], lambda x: x IS NOT NULL) "
    "AS sources FROM h GROUP BY query_id")

RETRIEVAL_CONTEXT_SQL = (
    f"WITH h AS ({FEDERATED_TOP_K_SQL}), b AS (SELECT h.query_id, h.rank, h.source, CASE WHEN h.source = 'startup' "
    "THEN 'Result #' || h.rank || ' (Startup): ' || coalesce(m.startup_name, 'Unnamed Startup') || chr(10) || "
    "'Industry: ' || coalesce(m.industry, 'Unknown') || chr(10) || 'Content: ' || coalesce(m.text, "
    "'No content available') || chr(10) ELSE 'Result #' || h.rank || ' (Industry Report): Untitled Report' || "
    "chr(10) || 'Industry: ' || coalesce(m.industry, 'Unknown') || chr(10) || 'Year: ' || coalesce(m.year, "
    "'Unknown') || chr(10) || 'Content: ' || coalesce(m.text, 'No content available') || chr(10) END AS block "
    "FROM h JOIN vector_store m USING (vec_id)), "
    "g AS (SELECT query_id, count(*) FILTER (WHERE source = 'startup') AS s, "
    "count(*) FILTER (WHERE source = 'report') AS r, string_agg(block, chr(10) || chr(10) ORDER BY rank) AS body "
    "FROM b GROUP BY query_id) "
    "SELECT query_id, CASE WHEN s > 0 AND r > 0 THEN 'The following information comes from both startup data (' "
    "|| s || ' results) and industry reports (' || r || ' results):' WHEN s > 0 THEN "
    "'The following information comes from startup data (' || s || ' results):' ELSE "
    "'The following information comes from industry reports (' || r || ' results):' END || chr(10) || chr(10) "
    "|| body AS context FROM g")


def approx_vector_top_k(spark: SparkSession, root: str, k: int = HITS_PER_QUESTION, index: str | None = None) -> DataFrame:
    """Approximately the k nearest vectors of both corpora for every question, from a stored ``index`` or a new one."""
    if index:
        return IX.search_index(_questions(spark, root), index, k, exact=False)
    return IX.approx_top_k(_questions(spark, root), R.corpus_vectors(Tables(spark, root).vector_store), k)


QUESTION_GATE_SQL = (
    f"WITH h AS ({FEDERATED_TOP_K_SQL}), n AS (SELECT query_id, CAST(count(*) AS INT) AS c FROM h GROUP BY 1), "
    "q AS (SELECT query_id, regexp_replace(text, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}"
    "\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}"
    "\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]+$', '', 'g') AS query FROM questions) "
    "SELECT q.query_id, q.query, CASE WHEN q.query = '' THEN 'blank' WHEN n.c IS NULL THEN 'no_hits' ELSE 'ok' END "
    "AS outcome, CASE WHEN q.query = '' THEN 'Please enter a question about startups or industry trends.' "
    "WHEN n.c IS NULL THEN 'I don''t have any information about that in my database. Please try asking about a "
    "different startup or topic.' END AS reply, CASE WHEN q.query <> '' AND n.c IS NOT NULL THEN n.c ELSE 0 END "
    "AS results_count FROM q LEFT JOIN n USING (query_id)")

QUESTION_RETRIEVAL_SQL = (
    f"WITH g AS ({QUESTION_GATE_SQL}), c AS ({HIT_SOURCE_COUNTS_SQL}), x AS ({RETRIEVAL_CONTEXT_SQL}) "
    "SELECT g.query_id, g.outcome, g.reply, g.results_count, "
    "CASE WHEN g.outcome = 'ok' THEN coalesce(c.startup_count, 0) ELSE 0 END AS startup_count, "
    "CASE WHEN g.outcome = 'ok' THEN coalesce(c.report_count, 0) ELSE 0 END AS report_count, "
    "CASE WHEN g.outcome = 'ok' THEN x.context END AS context "
    "FROM g LEFT JOIN c USING (query_id) LEFT JOIN x USING (query_id)")
