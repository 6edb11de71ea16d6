"""Encoding texts with a public byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
REMEMBERED = 600_000  # words, at about 200 bytes each in every worker

# Latin letters: any two of them in a row stay in one word, and each of these marks ends it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ž"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_WORD_AND_MARKS = re.compile(rf"([{LETTERS}]+)([.,;:!?)]+\n?|\n)?([{LETTERS}]*)")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def vocabulary_size(path: str) -> int:
    """How many ids a tokenizer has, special ones included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


class _NotAlone(Exception):
    """White space at the edge of a piece, which may belong to a longer run of it."""


class Encoder(dict):
    """A tokenizer that remembers the ids of every word, as written after a space.

    A byte-level BPE splits a text into words before it merges bytes, so the ids of a text are those
    of its words in a row. Texts are cut only where that split always cuts: at a single space between
    two other characters, and between a Latin letter and a mark such as a full stop. The tokenizer
    sees each piece once, until ``remembered`` pieces are known and the memory starts anew.
    """

    def __init__(self, path: str, remembered: int):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.marks: dict[str | None, bytes] = {None: b"", "": b""}
        self.remembered = remembered
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.alphabet = {n: as_bytes(chr(n))[0][0] for n in range(0x180) if re.match(f"[ {LETTERS}]", chr(n))}

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.merge(word.translate(self.alphabet))])

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _NotAlone
        if found := _WORD_AND_MARKS.fullmatch(piece):
            word, marks, more = found.groups()
            if marks not in self.marks:
                self.marks[marks] = self.plain(marks)
            ids = self[word] if marks else self.word(" " + word)
            ids += self.marks[marks] + (self.word(more) if more else b"")
        else:
            ids = self.plain(" " + piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > self.remembered:
            self.clear()
            self.marks = {None: b"", "": b""}
        first, *rest = text.split(" ")
        try:
            return self.plain(first) + b"".join(map(self.__getitem__, rest))
        except _NotAlone:
            first, *rest = _SINGLE_SPACE.split(text)
            if not rest:
                return self.plain(first)
            return self.plain(first) + b"".join(map(self.__getitem__, rest[:-1])) + self.plain(" " + rest[-1])


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(path, remembered)


def with_ids(frames: Iterator[pd.DataFrame], path: str, remembered: int = REMEMBERED, rows: int = 1000) -> Iterator[pd.DataFrame]:
    """``frames`` with ``ids`` in place of ``text``, at most ``rows`` at a time; for use inside tasks."""
    end = np.array([END_ID], "<u4").tobytes()
    for frame in frames:
        for at in range(0, len(frame), rows):
            some = frame.iloc[at:at + rows]
            yield some.drop(columns="text").assign(ids=[encoder(path, remembered).encode(text or "") + end for text in some["text"]])
