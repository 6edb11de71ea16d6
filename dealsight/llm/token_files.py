"""Token ids in binary files: frequent ids take one byte, and control bytes hold the lengths."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import, job_folder
from .common import read, stored
from .tokens import tokenizer_path, vocabulary_size, with_ids

# Bytes that each of the four 2-bit codes of a control byte stands for, and the bits of those bytes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], "<u4")

BLOCK_SCHEMA = """part int, before long, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary"""


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes, four ids each, and the 1 to 4 low bytes of every rank."""
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(int) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    low = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), low[np.arange(4) < sizes[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` wrote, found by table lookup."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    every_four = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return every_four[starts] & MASKS[sizes]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, block_ids: int = 16_384) -> None:
    """Write the ids of every text to ``path``, in ascending order of ``doc_id``.

    Ids are counted over all documents and replaced by their rank, so that the 256 most frequent take
    one byte. ``path/ranks`` lists the ids by rank and ``path/blocks`` holds the files: each row is a
    block of whole documents of about ``block_ids`` ids, with ``part`` giving the order of the files
    and ``before`` the ids of the same file before the block. Parquet is only the container, which
    gives every file system's writes and retried tasks for nothing.

    A null text is an empty document, which holds the end id alone. Repeated rows are documents of
    their own, and a null ``doc_id`` comes first.
    """
    spark = documents.sparkSession
    ensure_workers_import(spark)
    size = vocabulary_size(tokenizer)
    kind = np.dtype("<u2" if size <= 2**16 else "<u4")  # until they have ranks

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The ids of every document; a last row, without ids, has how often the task met each id."""
        total = np.zeros(size, np.int64)
        for frame in with_ids(frames, tokenizer):
            ids = [np.frombuffer(i, "<u4") for i in frame["ids"]]
            total += np.bincount(np.concatenate(ids), minlength=size)
            yield frame.assign(ids=[i.astype(kind).tobytes() for i in ids], counts=None)
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": [None], "counts": [total]})

    encoded = stored(documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, counts array<bigint>"),
                     "token_ids")
    ids = encoded.where("counts is null").select("doc_id", "ids")
    counts = (encoded.where("counts is not null").select(F.posexplode("counts").alias("id", "n")).where("n > 0")
              .groupBy("id").agg(F.sum("n").alias("n")).withColumn("id", F.col("id").cast("long")))
    counts = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)
    counts.select("rank", "id").write.parquet(f"{path}/ranks")
    by_rank = read_ranks(spark, path)  # no longer than the tokenizer's vocabulary
    rank_of = np.zeros(by_rank.max(initial=0) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    def block(part: int, before: int, docs: list[tuple[int, bytes]]) -> dict:
        control, data = pack_ranks(rank_of[np.frombuffer(b"".join(i for _, i in docs), kind)])
        return {"part": part, "before": before, "doc_ids": [None if pd.isna(d) else int(d) for d, _ in docs],
                "lengths": [len(i) // kind.itemsize for _, i in docs], "control": control, "data": data}

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, size, docs = TaskContext.get().partitionId(), 0, 0, []
        for frame in frames:
            blocks = []
            for doc in zip(frame["doc_id"], frame["ids"]):
                docs.append(doc)
                size += len(doc[1]) // kind.itemsize
                if size >= block_ids:
                    blocks.append(block(part, before, docs))
                    before, size, docs = before + size, 0, []
            if blocks:
                yield pd.DataFrame(blocks)
        if docs:
            yield pd.DataFrame([block(part, before, docs)])

    in_order = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    in_order.mapInPandas(write, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_ranks(spark: SparkSession, path: str) -> np.ndarray:
    """The token ids of the files at ``path`` by rank; at most one for each id of the tokenizer."""
    rows = spark.read.schema("rank int, id long").parquet(f"{path}/ranks").orderBy("rank").collect()
    return np.array([row["id"] for row in rows], np.int64)


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """The documents of the files at ``path``: doc_id, start (all ids before it) and its ids.

    With ``digests``, n_tokens and ids_crc32, the checksum of the ids as 32-bit integers, take the place of the ids.
    """
    by_rank = read_ranks(spark, path).astype("<u4")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    in_part = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(in_part).alias("n"))  # a row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                lengths = np.asarray(row.lengths)
                ids = by_rank[unpack_ranks(row.control, row.data, lengths.sum())]
                ends = np.cumsum(lengths)
                found = pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + ends - lengths})
                parts = np.split(ids, ends[:-1])
                yield (found.assign(n_tokens=lengths, ids_crc32=[crc32(part) for part in parts]) if digests
                       else found.assign(ids=[part.tobytes() for part in parts]))

    return (blocks.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start"))
            .select("start", "doc_ids", "lengths", "control", "data")
            .mapInPandas(documents, "doc_id long, start long, " + ("n_tokens long, ids_crc32 long" if digests else "ids binary")))


def token_file_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document in them.

    Columns: doc_id, start, n_tokens and ids_crc32, the checksum of its ids as 32-bit integers.
    """
    path = job_folder(spark, "token_files")
    write_token_files(read(spark, root, "documents"), path, tokenizer_path(tokenizer))
    return read_token_files(spark, path, digests=True)
