"""Encoding and decoding against the sentencepiece library, over small invented texts."""

import hashlib
import random

import pytest

from dealsight.llm.sentence_pieces import SHORT_WORD, PieceCoder, coder, model_path, piece_digests

ODD = ["", " ", "   ", "▁", "a ▁ b", " the house ", "x  y", "the" * 5000, "日本語のテキスト", "🙂\x00\t\n", "<s></s><unk><0x41>", "ﬁ²"]


@pytest.fixture(scope="module")
def pieces():
    return PieceCoder(model_path())


def test_any_text_is_encoded_and_decoded_as_by_the_library(pieces):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices("ab c▁  thein日é\n🙂", k=draw.randrange(150))) for _ in range(3000)]
    known = pieces.library.encode(texts)
    got = pieces.encode(texts)
    assert [ids.tolist() for ids in got] == known
    assert [pieces.decode(ids) for ids in got] == [pieces.library.decode(ids) for ids in known]


def test_words_merge_alike_together_and_alone(pieces):
    draw = random.Random(6)
    words = ["▁" + "".join(draw.choices("theinaros▁", k=draw.randrange(SHORT_WORD - 1))) for _ in range(500)]
    together = {words[n]: row for numbers, rows in pieces.merge_together(words) for n, row in zip(numbers, rows.tolist())}
    assert together == {word: pieces.merge(word) for word in words}


def test_forgotten_words_are_learned_again():
    few = PieceCoder(model_path(), remembered=3)
    for text in ("one two three four five", "two six", "one two"):
        assert few.encode([text])[0].tolist() == few.library.encode(text)


def test_digests_of_a_table_with_nulls_and_repeated_rows(spark, tmp_path):
    rows = [*enumerate(ODD), (50, None), (51, "word " * 30_000), (3, ODD[3]), (None, "no id")]
    schema = "doc_id long, text string, ids string, decoded string"
    for name, some in (("some", rows), ("none", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame([(*r, "x", None) for r in some], schema).write.parquet(f"{folder}/documents.parquet")
        library, expected = coder(model_path()).library, []
        for doc, text in some:
            ids = library.encode(text or "")
            expected.append((doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(library.decode(ids).encode()).hexdigest(), True))
        assert sorted(map(tuple, piece_digests(spark, folder).collect()), key=str) == sorted(expected, key=str)
