"""Ranked search against a plain version that scores every document, over small invented texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from dealsight.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {n: n + 32 for n in range(ord("A"), ord("Z") + 1)}
SCHEMA = "doc_id long, text string, n string, score string, terms string"


def plain_search(items, documents, k):
    """Scores of all documents for all items, worked out one by one."""
    counts = [(doc, Counter(TERM.findall((text or "").translate(UPPER)))) for doc, text in documents]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    size, words = len(counts), sum(n for _, _, n in counts)
    held = Counter(term for _, c, _ in counts for term in c)
    expected = []
    for item, text in items:
        scores = Counter()
        for term in set(TERM.findall((text or "").translate(UPPER))):
            weight = math.floor(1000 * math.log((2 * size + 2) / (2 * held[term] + 1)))
            for doc, c, n in counts:
                if doc is not None and term in c:
                    length = 100 - 50 + 50 * n * size // words
                    scores[doc] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(expected, key=str)


def random_texts(n, seed):
    """Texts with a few very frequent words and many rare ones."""
    draw = random.Random(seed)
    return [" ".join(f"w{int(draw.paretovariate(0.4)) % 500}" for _ in range(draw.randrange(1, 40))) for _ in range(n)]


def test_search_equals_plain_scores(spark):
    odd = [None, "", " .,-", "Élan ÉLAN élan", "w1 " * 50_000, "w3;W3/w4", "w1", "w1", "w1"]
    texts = odd + random_texts(1500, 1) + [random_texts(1, 2)[0]] * 300
    documents = [*enumerate(texts), (None, "w3 w4 w5")]
    items = [(n, t) for n, t in enumerate(random_texts(40, 3) + [None, "", "Élan", "missing", "w1"])] + [(None, "w7 w8")]
    docs = spark.createDataFrame([(*d, "x", "x", None) for d in documents], SCHEMA)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    for tile, block in ((10_000, 10_000), (12, 64)):
        got = search.ranked_search(asked, docs, 7, tile, block).collect()
        assert sorted(map(tuple, got), key=str) == plain_search(items, documents, 7)


def test_frequent_terms_add_no_documents_once_the_best_are_known():
    """Ten documents hold a rare term; the thousands that hold only a frequent one needn't be looked at."""
    block = search.Postings(np.arange(5000), np.array([0, 10, 5010]), np.append(np.arange(10), np.arange(5000)),
                            np.full(5010, 100), np.array([100, 100]))
    block.impacts[10:] += np.arange(5000) % 2
    block.highest[1] = 101
    query = search.Query(0, np.array([0, 1]), np.array([900, 3]))
    ids, scores = search.best_of_block(query, block, 5)
    assert ids.tolist() == [1, 3, 5, 7, 9] and set(scores.tolist()) == {90_303}


def test_empty_tables_give_no_results(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(items, docs.limit(0)).count() == 0
    assert search.ranked_search(items.limit(0), docs).count() == 0


def test_benchmark_items_find_their_own_passages(spark, tmp_path):
    texts = random_texts(60, 4)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(texts[:9])), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = search.benchmark_matches(spark, str(tmp_path), 3)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search([*enumerate(texts[:9])], [*enumerate(texts)], 3)
