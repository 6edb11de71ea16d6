"""Properties over many generated inputs: rules agree with plain Python, results ignore partitioning."""

import random
import re

from pyspark.sql import functions as F

from dealsight.functions import parsing as P
from dealsight.operators import companies as C
from dealsight.schemas import STAGING_COLUMNS
from dealsight.tables import Tables
from helpers import spark_rows

RATES = (("$", 1.0), ("€", 1.1), ("CA$", 0.73), ("CN¥", 0.14))
SCALE = {"K": 1e3, "M": 1e6, "B": 1e9}
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def money_py(v):
    def read(t):
        return float(t) if NUMBER.fullmatch(t) else None

    u = v.upper()
    for prefix, rate in RATES:
        if u.startswith(prefix):
            if u[-1:] in SCALE:
                n = read(v.replace(prefix, "").replace(u[-1], ""))
                return None if n is None else n * SCALE[u[-1]] * rate
            n = read(v.replace(prefix, ""))
            return None if n is None else n * rate
    return read(v)


def test_money_rule_on_generated_values(spark):
    rnd = random.Random(7)
    parts = ["$", "€", "CA$", "ca$", "CN¥", "£", "", "-", "+"]
    nums = ["1", "12.5", "0.7", "1e3", "5.", ".5", "1,200", "007", "", "N/A", "3.5E-2"]
    sufs = ["", "K", "M", "B", "m", "k", "MM", " ", "KB", "%"]
    values = sorted({rnd.choice(parts) + rnd.choice(nums) + rnd.choice(sufs) for _ in range(600)})
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.x for r in df.select("v", P.funding_to_usd(F.col("v")).alias("x")).collect()}
    for v in values:
        want = money_py(v)
        assert (got[v] is None) == (want is None), v
        if want is not None:
            assert abs(got[v] - want) <= 1e-9 * max(1.0, abs(want)), v


def test_ranking_does_not_depend_on_partitioning(spark, small):
    t = Tables(spark, small)
    staging = t.staged_listings.select(*STAGING_COLUMNS)

    def top(parts):
        s = staging.repartition(parts)
        refined = C.refine_companies(s)
        return C.top_competitors(C.best_row_per_company(C.company_merged(C.best_candidates(refined),
                                                                         t.org_directory.repartition(parts))))

    assert spark_rows(top(1)) == spark_rows(top(13))


def test_increment_is_idempotent(spark, small):
    refined = C.refine_companies(Tables(spark, small).staged_listings.select(*STAGING_COLUMNS))
    first = C.refined_increment(refined, spark.createDataFrame([], refined.schema))
    assert C.refined_increment(refined, first).count() == 0


def test_other_jobs_do_not_depend_on_partitioning(spark, small):
    from dealsight.operators import dealflow as DF
    from dealsight.operators import retrieval as R
    from dealsight.sources import requests as RQ

    t = Tables(spark, small)
    signups = RQ.route_bodies(t.api_requests, RQ.SIGNUP).drop("_obj")
    a = DF.register_investors(signups.repartition(1), t.investors.repartition(1))
    b = DF.register_investors(signups.repartition(11), t.investors.repartition(7))
    assert spark_rows(a) == spark_rows(b)

    staging = t.staged_listings.select(*STAGING_COLUMNS)

    def upsert(parts):
        s = staging.repartition(parts)
        merged = C.company_merged(C.refine_companies(s), t.org_directory.repartition(parts))
        return C.upsert_company_updates(s, t.update_cards.repartition(parts), merged, t.org_directory)

    assert spark_rows(upsert(1)) == spark_rows(upsert(9))

    q = t.questions.select("query_id", "industry", "embedding")
    c = R.corpus_vectors(t.vector_store)
    assert spark_rows(R.exact_top_k(q.repartition(1), c.repartition(1), 8)) == \
        spark_rows(R.exact_top_k(q.repartition(5), c.repartition(13), 8))
