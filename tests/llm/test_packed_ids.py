"""Packed documents hold the token ids themselves."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from dealsight.llm.packing import packed_documents
from dealsight.llm.tokens import tokenizer_path


def test_packed_documents_hold_all_ids(spark):
    texts = {1: "A short text.", 2: "many words " * 900, 3: None}
    rows = packed_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    encode = Tokenizer.from_file(os.fspath(tokenizer_path(None))).encode
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in pieces)
