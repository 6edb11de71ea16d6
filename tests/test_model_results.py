"""Models see a text once: within a job, and from run to run where results are kept."""

import os

from pyspark.sql import functions as F

from dealsight.operators import inference as INF
from dealsight.operators.model_results import with_result
from dealsight.plans import analysis


def counting(folder):
    """A model that embeds by length or answers in upper case, failing on the text ``bad``, and all texts it was given."""
    folder = str(folder)
    os.makedirs(folder, exist_ok=True)

    def factory():
        def model(given):
            for text in [given] if isinstance(given, str) else given:
                with open(os.path.join(folder, os.urandom(8).hex()), "w") as file:
                    file.write(text)
            if given == "bad":
                raise ValueError("no answer")
            return given.upper() if isinstance(given, str) else [[float(len(text))] * 384 for text in given]
        return model

    return factory, lambda: sorted(open(os.path.join(folder, f)).read() for f in os.listdir(folder))


def test_only_new_texts_reach_the_model(spark, tmp_path):
    model, calls = counting(tmp_path / "calls")
    store = str(tmp_path / "store")

    def run(*texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
        return {r.id: r.g and (r.g.text, r.g.error) for r in with_result(rows, "text", "g", INF.generate, model, store).collect()}

    failed = (None, "ValueError: no answer")
    assert run("a", "b", "a", None, "bad") == {0: ("A", None), 1: ("B", None), 2: ("A", None), 3: None, 4: failed}
    assert calls() == ["a", "b", "bad"]
    assert run("b", "c", "bad") == {0: ("B", None), 1: ("C", None), 2: failed}
    assert calls() == ["a", "b", "bad", "bad", "c"]  # a failed call is made again
    other, other_calls = counting(tmp_path / "other")
    rows = spark.createDataFrame([("a",)], "text string")
    assert with_result(rows, "text", "g", INF.generate, other, store).first().g.text == "A"
    assert other_calls() == ["a"]


def test_every_chunk_is_embedded_once(spark, small, tmp_path):
    model, calls = counting(tmp_path / "calls")
    results = str(tmp_path / "results")
    first = analysis.upsert_chunk_vectors(spark, small, model, str(tmp_path / "a"), results)
    new = spark.read.parquet(str(tmp_path / "a" / "report_vectors")).filter(F.size("embedding") == 384)
    chunks = {r.text for r in new.filter(F.col("embedding")[0] == F.length("text")).collect()}
    assert chunks and calls() == sorted(chunks)
    second = analysis.upsert_chunk_vectors(spark, small, model, str(tmp_path / "b"), results)
    assert len(calls()) == len(chunks)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


def test_without_a_store_chunks_are_still_embedded_once(spark, small, tmp_path):
    model, calls = counting(tmp_path / "calls")
    analysis.report_indexing(spark, small, embedder=model, out_dir=str(tmp_path / "out"))
    added = spark.read.parquet(str(tmp_path / "out" / "report_vectors")).filter(F.col("embedding")[0] == F.length("text"))
    assert len(calls()) == added.count() > 0
