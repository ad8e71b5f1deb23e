"""Cost-balanced packing of documents into training sequences.

Attention costs grow with the square of a document's length inside a sequence, so sequences
holding equally many tokens can differ much in cost. Whole sequences are cut off long documents;
what remains is assigned in descending order to the sequence with the lowest cost so far that
has room, and cut only where it does not fit. Each task packs its own documents, batch by batch:
a batch leaves less than one sequence of padding in all.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table

#: How the vocabulary's texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends every document.
END = 0

SCHEMA = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of the given lengths."""
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            rest.append((whole - length, doc, whole))
    open_ = [(0.0, sequence + i, 0) for i in range(-(-sum(-x[0] for x in rest) // capacity))]
    for left, doc, start in sorted(rest):
        left = -left
        while left:
            cost, number, used = heapq.heappop(open_)
            length = min(left, capacity - used)
            pieces.append((doc, start, length, number, used))
            if used + length < capacity:
                heapq.heappush(open_, (cost + length + quadratic * length * length, number, used + length))
            left, start = left - length, start + length
    return pieces


def _packed(batches: Iterable[pa.RecordBatch], rank_file: str, capacity: int, quadratic: float) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(rank_file)
    number = TaskContext.get().partitionId() << 40
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    for batch in batches:
        ids = batch["id"].to_pylist()
        tokens = [np.array([*encoding.encode_ordinary(t.as_py() or ""), END], "<u4") for t in batch["text"]]
        rows = [
            (ids[doc], start, length, zlib.crc32(tokens[doc][start : start + length].tobytes()), len(tokens[doc]), number + sequence, offset)
            for doc, start, length, sequence, offset in pack([len(t) for t in tokens], capacity, quadratic)
        ]
        number += 1 + max((r[5] - number for r in rows), default=0)
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, quadratic: float = 1 / 1024,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    A piece's cost is its length plus ``quadratic`` times its length squared. Every document ends
    with token 0, so a null or empty text is a single token. Repeated rows are packed each by
    itself; null ids stay null. ``tokenizer_dir``, by default ``TOKENIZER_DIR``, must exist on
    every worker.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(partial(_packed, rank_file=rank_file, capacity=capacity, quadratic=quadratic), SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
