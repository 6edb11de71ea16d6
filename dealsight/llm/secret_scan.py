"""Finding credentials in texts, with a random forest that tells them from harmless strings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import, job_folder
from .common import read
from .secret_examples import example_findings
from .tokens import tokenizer_path

MASK = "[secret]"
NEAR = 48  # characters before and after a finding in which words count as neighbours

KEY_FORM = r"A[KS]IA[A-Z2-7]{16}|gh[oprsu]_[A-Za-z0-9]{30}|github_pat_|[rs]k_live_|glpat-|xox[abprs]-|AIza[A-Za-z0-9_-]{30}"
KNOWN_KEY = re.compile(rf"(?<![A-Za-z0-9])(?:{KEY_FORM})")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{12})"
                       rf"(?=[A-Za-z_+/-]*\d|(?:[A-Za-z0-9_+/-]*[_+/-])?(?:{KEY_FORM}))[A-Za-z0-9_+/-]+={{0,2}}")
CREDENTIAL_WORD = re.compile(r"(?i)pass(word|wd)?|token|secret|api.?key|access.?key|auth|bearer|credential|private.?key")
# What is assigned to a credential's name is a candidate of any length and with any characters.
CREDENTIAL_NAME = (r"(?:pass(?:word|wd|phrase|code)?|pwd|token|secret|api.?key|access.?key|auth(?:orization)?|bearer|credential|"
                   r"private.?key)(?:(?<!token)s|key|value|\d{1,4}|[_-]\w{1,20})?[\"'\])*]{0,3}")
SEPARATOR = re.compile(r"[=:]+>?")
NAME_BEFORE = re.compile(rf"(?i){CREDENTIAL_NAME}\s*$")
ASSIGNED = re.compile(rf"(?i){CREDENTIAL_NAME}\s*[=:]+>?[\s*]*(?:(?:bearer|basic)\s+)?[\"']?$")
VALUE = re.compile(r"(?i)(?:\*\*)?\s*(?:(?:bearer|basic)\s+)?(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|"
                   r"([<{\[(][^\s<>{}\[\]()=:]{1,80}[>}\])])(?=[\s,;]|$)|"
                   rf"[\"']?((?:(?![&;,]\w{{1,40}}=|</|{CREDENTIAL_NAME}[=:])\S)*(?<![\s\"',;)\]}}>=:])))")
STAND_IN = re.compile(r"(?i)your|example|change.?me|placeholder|insert|x{4}|\*{3}|^[<{\[(].*[>}\])]$|^\$(?:[{(]|(?-i:[A-Z_]+$))|^%[(\w]|"
                      r"^[a-z_][\w.]*[(\[]|^[a-z_]\w*\.[a-z_][\w.]*$|^(?:none|null|nil|true|false|str|string|text|required|optional|undefined)$")
HARMLESS_WORD = re.compile(r"(?i)\b(commit|sha\d*|md5|checksum|digest|etag|revision|uuid|id|order|build|version|file)\b")
# user:password@host in a web or database address.
ADDRESS_PASSWORD = re.compile(r"(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@\"'<>]{0,100}:([^\s@/\"'<>]{1,200})(?=@[\w\[])")
IN_ADDRESS = re.compile(r"://[^\s:/@]*:$")
# Embedded files and the hashes that package lists hold: long random strings, but public ones.
PUBLIC_DATA = re.compile(r"(?i);base64,\s*$|\bsha(?:1|256|384|512)-$")
PUBLIC_HASH = re.compile(r"sha(?:1|256|384|512)-")
# A whole component of a path; a name without a slash is no path.
TRIAL_PATH = re.compile(r"(?i)(?:^(?=[^/\\]*[/\\])|[/\\])(?:tests?|examples?|samples?|fixtures?|mocks?|demos?|docs?)(?:[/\\]|$)")


def _kinds(value: str) -> np.ndarray:
    """Each character as a number: 0 to 25 for letters, 26 for digits, 27 for others."""
    codes = np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8).astype(int) - 97
    return np.where((codes >= 0) & (codes < 26), codes, np.where((codes >= -49) & (codes < -39), 26, 27))


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string in a text that may be a secret. They can overlap."""
    spans = {m.span() for m in CANDIDATE.finditer(text)} | {m.span(1) for m in ADDRESS_PASSWORD.finditer(text)}
    for m in SEPARATOR.finditer(text):
        if NAME_BEFORE.search(text[max(0, m.start() - NEAR):m.start()]) and (value := VALUE.match(text, m.end())):
            start, end = value.span(value.lastindex)
            if start < end:
                spans.add((start, end))
    return sorted(spans)


@dataclass
class SecretScanner:
    """A trained forest, the words of its dictionary and how likely one character follows another in them."""

    words: frozenset[str]
    follows: np.ndarray
    trees: list[tuple[np.ndarray, ...]]

    def features(self, before: str, value: str, after: str, path: str | None) -> list[float]:
        """What the forest sees: length, character transitions, dictionary coverage, path and neighbours."""
        kinds = _kinds(value)
        covered, at, low = 0, 0, value.lower()
        while at < len(low) - 2:
            end = next((e for e in range(min(len(low), at + 16), at + 2, -1) if low[at:e] in self.words), at)
            covered += end - at
            at = max(end, at + 1)
        types = np.array([c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in value])
        lead = before[-NEAR:]
        steps = max(1, len(value) - 1)
        return [float(len(value)), float(self.follows[kinds[:-1], kinds[1:]].sum() / steps), float((types[1:] != types[:-1]).sum() / steps),
                covered / len(value), float((types == 1).mean()), float((types == 2).mean()), float((types == 0).mean()),
                float(bool(TRIAL_PATH.search(path or ""))), float(lead.endswith(("/", "."))),
                float(bool(CREDENTIAL_WORD.search(lead[-20:]))), float(bool(HARMLESS_WORD.search(lead[-20:]))),
                float(bool(re.search(r"[=:]\s*[\"']?$", lead))), float(bool(CREDENTIAL_WORD.search(after[:NEAR]))),
                float(bool(KNOWN_KEY.search(value))), float(bool(ASSIGNED.search(lead))), float(lead.endswith(('"', "'"))),
                float(lead.endswith(" ")), float(bool(STAND_IN.search(value))), float(bool(CREDENTIAL_WORD.search(value))),
                len(set(value)) / len(value), float(after.startswith("@") and bool(IN_ADDRESS.search(lead))),
                float(bool(PUBLIC_DATA.search(lead) or PUBLIC_HASH.match(value)))]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """How likely each row of ``features`` is a secret: the mean over all trees."""
        total = np.zeros(len(features))
        for feature, threshold, left, right, chance in self.trees:
            at = np.zeros(len(features), int)
            while (inner := left[at] >= 0).any():
                goes_left = features[np.arange(len(at)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += chance[at]
        return total / len(self.trees)

    def scan(self, texts: pd.Series, paths: pd.Series) -> list[list[tuple[int, int, float]]]:
        """The secrets in each text: start, length and how likely each is one."""
        found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        places, features = [], []
        for n, (text, path) in enumerate(zip(texts, paths)):
            for start, end in candidates(text or ""):
                places.append((n, start, end))
                features.append(self.features(text[max(0, start - NEAR):start], text[start:end], text[end:end + NEAR], path))
        if places:
            for (n, start, end), chance in zip(places, self.chances(np.array(features)).tolist()):
                if chance >= 0.5:
                    if found[n] and start < sum(found[n][-1][:2]):  # overlapping secrets count as one
                        start, length, other = found[n].pop()
                        end, chance = max(end, start + length), max(chance, other)
                    found[n].append((start, end - start, chance))
        return found


def dictionary(tokenizer: str) -> list[str]:
    """The words of three letters or more in a tokenizer's vocabulary."""
    from tokenizers import Tokenizer

    return sorted({t[1:].lower() for t in Tokenizer.from_file(tokenizer).get_vocab() if re.fullmatch("Ġ[A-Za-z]{3,}", t)})


def train_scanner(spark: SparkSession, words: list[str], findings: list[tuple[str, str, str, str, int]] | None = None,
                  trees: int = 30, depth: int = 8) -> SecretScanner:
    """Train a scanner on labelled ``findings``, by default 6,000 made-up ones.

    A finding is the text before it, itself, the text after it, the path of its file, and 1 if it is a
    real secret, else 0.
    """
    follows = np.ones((28, 28))
    for word in words:
        kinds = _kinds(word)
        np.add.at(follows, (kinds[:-1], kinds[1:]), 1)
    scanner = SecretScanner(frozenset(words), np.log(follows / follows.sum(axis=1, keepdims=True)), [])
    rows = [(scanner.features(*finding[:4]), float(finding[4])) for finding in findings or example_findings(words)]
    labelled = spark.createDataFrame(rows, "features array<double>, label double").select(
        array_to_vector("features").alias("features"), "label")
    path = job_folder(spark, "secret_forest")
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(labelled).write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()  # at most 2^(depth + 1) a tree
    for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        cuts = [s["leftCategoriesOrThreshold"] for s in tree["split"]]
        stats = np.stack(tree["impurityStats"])
        scanner.trees.append((
            np.array([max(0, s["featureIndex"]) for s in tree["split"]]), np.array([c[0] if len(c) else 0.0 for c in cuts]),
            tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy(), stats[:, 1] / stats.sum(axis=1)))
    return scanner


def default_scanner(spark: SparkSession, tokenizer: str | None = None) -> SecretScanner:
    """A scanner trained on the made-up findings, with a tokenizer's words as dictionary."""
    return train_scanner(spark, dictionary(tokenizer_path(tokenizer)))


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Every secret in ``documents`` (doc_id, text, source): doc_id, start, length and score.

    start counts characters from 0, and source serves as the path if it is one. Null and empty texts hold none;
    repeated rows give repeated results.
    """
    ensure_workers_import(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(scanner)  # some megabytes, set by dictionary and forest

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = shared.value.scan(frame["text"], frame["source"])
            rows = [(doc, *secret) for doc, secrets in zip(frame["doc_id"], found) for secret in secrets]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "score"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text", "source").mapInPandas(
        scan, "doc_id long, start long, length long, score double")


def masked(scanner: SecretScanner, spark: SparkSession) -> Column:
    """Column text with ``MASK`` in place of every secret."""
    shared = spark.sparkContext.broadcast(scanner)

    @F.pandas_udf("string")
    def mask(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in parts:
            texts = texts.copy()
            for n, secrets in enumerate(shared.value.scan(texts, paths)):
                for start, length, _ in reversed(secrets):
                    texts.iat[n] = texts.iat[n][:start] + MASK + texts.iat[n][start + length:]
            yield texts

    return mask("text", "source")


def without_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """``documents`` with every secret masked in text, and n_chars, if it is a column, as the new length. No row goes."""
    ensure_workers_import(documents.sparkSession)
    clean = documents.withColumn("text", masked(scanner, documents.sparkSession))
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The secrets in all documents: doc_id, start, length and score."""
    return find_secrets(read(spark, root, "documents"), default_scanner(spark, tokenizer))
