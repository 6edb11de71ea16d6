"""Batch inference with caller-supplied models.

A model is given as a *factory*: a picklable zero-argument callable that builds
the model. Each Python worker builds it once and keeps it for every batch and
task it runs. Rows travel in Arrow batches through iterator pandas UDFs; a
failing row is recorded (``error`` column) instead of failing the job.

The defaults are small deterministic models that need no network or weights, so
the dataflow can be tested anywhere; they make no claim about quality.
"""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_workers_import

EMBEDDING_DIM = 384
INSTRUCTIONS_END = "\n---\nText:\n"

MODELS_KEPT = 3
_MODELS: dict[str, object] = {}


def model_key(factory: Callable) -> str:
    """A name for ``factory``'s model that is the same in every task of a job: the digest of its pickled form."""
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def _model(factory: Callable, key: str):
    """The worker's instance of the model named ``key``, built on first use; the last few are kept."""
    if key not in _MODELS:
        while len(_MODELS) >= MODELS_KEPT:
            _MODELS.pop(next(iter(_MODELS)))
        _MODELS[key] = factory()
    return _MODELS[key]


class HashingEmbedder:
    """Offline embedder: signed feature hashing of lower-cased word tokens, scaled to unit length."""

    name = "hashing-embedder"

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim
        self.token = re.compile(r"\w+")

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            v = np.zeros(self.dim, dtype=np.float64)
            for tok in self.token.findall((text or "").lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                v[h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32))
        return out

    def __repr__(self):
        return f"HashingEmbedder({self.dim})"


def hashing_embedder() -> HashingEmbedder:
    return HashingEmbedder(EMBEDDING_DIM)


class CharacterCounts:
    """Embeds a text by how often its characters occur, each counted at its code point modulo ``dim``."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.bincount(np.frombuffer(t.encode("utf-32-le"), "<u4") % self.dim, minlength=self.dim) for t in texts]


def character_counter() -> CharacterCounts:
    return CharacterCounts(EMBEDDING_DIM)


def embed(text: Column, factory: Callable = hashing_embedder) -> Column:
    """Embed a text column in bulk with the factory's model (one instance per worker)."""
    ensure_workers_import()
    key = model_key(factory)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(factory, key)
        for s in batches:
            vectors = model(s.fillna("").tolist())
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in vectors])

    return _embed(text)


# ---------------------------------------------------------------- text generation

GENERATION = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("tokens", T.LongType()),
])


class ExtractiveModel:
    """Offline text model: answers with telling sentences from the whole prompt, under section headings.

    The prompt is cut into as many equal parts as sentences are wanted, and each part gives the sentence
    whose words are most frequent in all of it. Instructions that end in ``INSTRUCTIONS_END`` don't count.
    ``sections`` names the headings; with none, the answer is one paragraph.
    """

    name = "extractive"

    def __init__(self, sections: tuple[str, ...] = (), sentences_per_section: int = 2):
        self.sections = sections
        self.per = sentences_per_section
        self.split = re.compile(r"(?<=[.!?])\s+|\n+")

    def __call__(self, prompt: str) -> str:
        body = prompt.split(INSTRUCTIONS_END, 1)[-1]
        sentences = [s.strip(" #*-") for s in self.split.split(body) if s and s.strip(" #*-")]
        if not sentences:
            sentences = ["No content."]
        sentences = self.telling(sentences, self.per * (len(self.sections) or 3))
        if not self.sections:
            return " ".join(sentences)
        parts = []
        for i, heading in enumerate(self.sections):
            chunk = sentences[i * self.per:(i + 1) * self.per] or sentences[-1:]
            parts.append(f"## {heading}\n" + " ".join(chunk))
        return "\n\n".join(parts)

    @staticmethod
    def telling(sentences: list[str], wanted: int) -> list[str]:
        """At most ``wanted`` of ``sentences``, in order, one from each of as many equal parts."""
        words = [set(re.findall(r"\w+", s.lower())) for s in sentences]
        uses = Counter(w for some in words for w in some)
        weights = [sum(uses[w] for w in some) / (len(some) + 3) for some in words]
        cuts = np.linspace(0, len(sentences), min(wanted, len(sentences)) + 1).astype(int)
        return [sentences[max(range(a, b), key=weights.__getitem__)] for a, b in zip(cuts, cuts[1:])]

    def __repr__(self):
        return f"ExtractiveModel({self.sections!r}, {self.per})"


REPORT_SECTIONS = ("Executive Summary", "Market Size", "Key Trends", "Risks", "Outlook", "Notable Players")
DECK_SECTIONS = ("Company Overview", "Problem", "Solution", "Product", "Market Opportunity", "Business Model",
                 "Traction", "Competition", "Team", "Financials", "Funding Ask")


def report_summarizer() -> ExtractiveModel:
    return ExtractiveModel(REPORT_SECTIONS)


def deck_summarizer() -> ExtractiveModel:
    return ExtractiveModel(DECK_SECTIONS)


def analyst() -> ExtractiveModel:
    return ExtractiveModel(("Overview", "Market Position", "Competitors", "Risks", "Recommendation"), 2)


def answerer() -> ExtractiveModel:
    return ExtractiveModel((), 2)


class WholeText:
    """Returns what it is given: keeps jobs complete where no text model is at hand. Blank text fails."""

    name = "whole-text"

    def __call__(self, prompt: str) -> str:
        return prompt if prompt.strip() else ""


def whole_text() -> WholeText:
    return WholeText()


def generate(prompt: Column, factory: Callable = answerer) -> Column:
    """Run the factory's text model on every non-NULL prompt.

    Returns a struct: ``text`` (NULL on failure or empty output), ``error``,
    ``model``, ``latency_ms`` and ``tokens`` (whitespace-separated words of the
    prompt and the answer).
    """
    ensure_workers_import()
    key = model_key(factory)

    @F.pandas_udf(GENERATION)
    def _generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(factory, key)
        name = getattr(model, "name", type(model).__name__)
        for s in batches:
            rows = []
            for p in s.tolist():
                if p is None:
                    rows.append((None, None, name, None, None))
                    continue
                t0 = time.perf_counter()
                try:
                    text = model(p)
                    err = None if text else "empty response"
                except Exception as exc:
                    text, err = None, f"{type(exc).__name__}: {exc}"
                ms = int((time.perf_counter() - t0) * 1000)
                tokens = len(p.split()) + (len(text.split()) if text else 0)
                rows.append((text or None, err, name, ms, tokens))
            yield pd.DataFrame(rows, columns=[f.name for f in GENERATION.fields])

    return _generate(prompt)
