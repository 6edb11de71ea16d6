"""Encoding and decoding texts with a SentencePiece vocabulary of merges."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .common import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

# Kinds of pieces in a model file.
NORMAL, BYTE = 1, 6

SHORT_WORD = 40  # characters up to which words are merged together
CHARACTERS = 0x110000


def model_path(path: str | None = None) -> str:
    """``path``, or the 32k merge vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCoder(dict):
    """Encodes texts by merging the best-scored pair of neighbouring symbols until no pair is a piece.

    No piece of such a vocabulary has a space after another character, so no merge reaches over the beginning of a
    word, and the ids of a text are those of its words in a row. The ids of words are remembered until
    there are more than ``remembered``. A key is a word without the space that begins it.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        super().__init__()
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or len(self.bytes) < 256 or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(SPACE in piece.lstrip(SPACE) for piece in self.ids)):
            raise ValueError(f"{path} is not a merge vocabulary that keeps texts as they are")
        self.library = SentencePieceProcessor(model_file=path)
        self.remembered = remembered
        self.words = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
        surfaces = [b""] * len(model.pieces)  # other pieces stand for no text
        for piece, i in self.ids.items():
            surfaces[i] = piece.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            surfaces[i] = bytes([b])
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(x) for x in surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        # Symbols are numbered by piece; characters that are no piece follow. Places in the scores' order are costs.
        self.size = len(model.pieces)
        self.symbols = np.arange(CHARACTERS) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        places = np.unique([-model.pieces[i].score for i in self.ids.values()], return_inverse=True)[1]
        self.costs = dict(zip(self.ids, places.tolist()))
        pairs = sorted((self._pair(piece[:cut], piece[cut:]), self.costs[piece], i) for piece, i in self.ids.items()
                       for cut in range(1, len(piece)) if self._symbol(piece[:cut]) and self._symbol(piece[cut:]))
        self.pairs, self.pair_costs, self.pair_ids = np.array([*pairs, (2**62, len(places), -1)]).T.copy()

    def _symbol(self, text: str) -> int | None:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _pair(self, left: str, right: str) -> int:
        return (self._symbol(left) or 0) << 32 | (self._symbol(right) or 0)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the table of pairs has each pair of symbols; its last row stands for pairs that are no piece."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, at, len(self.pairs) - 1)

    def merge_together(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The numbers of words that end as equally many symbols, and these symbols, one row a word.

        A step merges the best pair of every word that has one, the leftmost of equal ones, which makes the word a
        symbol shorter. So words wait until those that began longer have come down to their length.
        """
        lengths = np.array([len(w) for w in words])
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        starts = np.cumsum(lengths) - lengths
        width = lengths.max()
        rows, agenda, numbers = np.zeros((0, width), int), np.zeros((0, width - 1), int), np.zeros(0, int)
        while width:
            new = np.flatnonzero(lengths == width)
            added = symbols[starts[new, None] + np.arange(width)]
            rows, numbers = np.concatenate([rows, added]), np.concatenate([numbers, new])
            agenda = np.concatenate([agenda, self._find(added[:, :-1], added[:, 1:])])
            if width == 1:
                yield numbers, rows
                return
            costs = self.pair_costs[agenda]
            best = costs.argmin(axis=1)
            final = costs[np.arange(len(rows)), best] == self.pair_costs[-1]
            yield numbers[final], rows[final]
            rows, agenda, numbers, best = (x[~final] for x in (rows, agenda, numbers, best))
            each = np.arange(len(rows))
            rows[each, best] = self.pair_ids[agenda[each, best]]
            rows = rows[np.arange(width) != best[:, None] + 1].reshape(len(each), width - 1)
            agenda = agenda[np.arange(width - 1) != best[:, None]].reshape(len(each), width - 2)
            for side in (best - 1, best):  # the pairs that the new symbol makes with its neighbours
                some = np.flatnonzero((side >= 0) & (side < width - 2))
                agenda[some, side[some]] = self._find(rows[some, side[some]], rows[some, side[some] + 1])
            width -= 1

    def merge(self, word: str) -> list[int]:
        """The symbols of one word of any length, with its agenda of pairs as a heap."""
        costs, symbols = self.costs, list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(word) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged with another symbol
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(word):
                before[following] = left
            for first, second in ((before[left], left), (left, following)):
                if first >= 0 and second < len(word) and (longer := symbols[first] + symbols[second]) in costs:
                    heappush(agenda, (costs[longer], first, longer))
        return [self._symbol(s) for s in symbols if s]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        short = [word for word in words if len(word) < SHORT_WORD]
        for numbers, rows in self.merge_together([SPACE + word for word in short]) if short else ():
            ids, size = rows.astype("<i4").tobytes(), 4 * rows.shape[1]
            self.update(zip(map(short.__getitem__, numbers.tolist()), (ids[at:at + size] for at in range(0, len(ids), size))))
            for n in np.flatnonzero((rows >= self.size).any(axis=1)):
                self[short[numbers[n]]] = self.with_bytes(rows[n].tolist())
        for word in words:
            if len(word) >= SHORT_WORD:
                self[word] = self.with_bytes(self.merge(SPACE + word))

    def with_bytes(self, symbols: list[int]) -> bytes:
        """The ids of ``symbols``: characters that are no piece are encoded by their bytes."""
        return np.array([i for s in symbols for i in (
            [s] if s < self.size else [self.bytes[b] for b in chr(s - self.size).encode()])], "<i4").tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text; of several spaces in a row all but the first belong to the next word."""
        if SPACE in text or "  " in text or text[-1:] == " " or text[:1] in ("", " "):
            return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty one has none."""
        split = [self.split(text) for text in texts]
        if len(self) > self.remembered:
            self.clear()
        if new := set(chain.from_iterable(split)) - self.keys():
            self.learn(list(new))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, which are those of pieces and bytes."""
        sizes = self.surface_sizes[ids]
        shifts = self.surface_starts[ids] - np.cumsum(sizes) + sizes
        text = self.surface_bytes[np.arange(sizes.sum()) + np.repeat(shifts, sizes)]
        return text.tobytes().decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def coder(path: str) -> PieceCoder:
    """The coder of this worker process."""
    return PieceCoder(path)


def with_pieces(documents: DataFrame, model: str, rows: int = 500) -> DataFrame:
    """The doc_id of each document with its ids, the text decoded from them, and whether both are ``as_library``.

    A null text counts as empty, which has no ids. Texts are encoded whole, ``rows`` at a time, and each such batch
    is compared with what the sentencepiece library makes of it. An empty table gives an empty result.
    """
    ensure_workers_import(documents.sparkSession)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = coder(model)
        for frame in (some.iloc[at:at + rows] for some in frames for at in range(0, len(some), rows)):
            texts = frame["text"].tolist()
            ids = pieces.encode(texts)
            decoded = [pieces.decode(i) for i in ids]
            known = pieces.library.encode(texts, num_threads=1)
            same = [a.tolist() == b and c == d for a, b, c, d in zip(ids, known, decoded, pieces.library.decode(known))]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "ids": ids, "decoded": decoded, "as_library": same})

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id long, ids array<int>, decoded string, as_library boolean")


def piece_digests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """All documents encoded and decoded: doc_id, n_tokens, digests of the ids and of the decoded text, and as_library."""
    coded = with_pieces(read(spark, root, "documents"), model_path(model))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "as_library")
