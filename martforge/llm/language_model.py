"""A Katz backoff language model of word pairs.

A pair seen in training gets its Good-Turing discounted share of what followed its first word.
What the discounts leave over goes to all other words, in proportion to their own probability one
level down; there, what is left over goes to unknown words as a whole. The backoff weight of each
context makes its probabilities add up to exactly one.

Documents are kept as blocks of numbered words. Each block asks for the counts of its distinct words
and pairs, in compressed messages to the parts of the count table that hold them, and gets the counts
back in the same order. So a token never crosses the network by itself, and a frequent pair costs no
more than one number a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table, fold, stored

#: Stand for the start and the end of a document among the hashes of words.
START, END = 0, 1
#: Counts up to this one get Good-Turing discounts.
TRUSTED = 5
#: Tokens after which a block is closed; longer documents go on in the next one.
BLOCK_TOKENS = 500_000
#: Tokens of the corpus for each part of the count table, at most.
PART_TOKENS = 2_000_000

_BLOCK = "rows array<long>, ids array<long>, trained array<boolean>, lengths array<int>, n_tokens long, tokens binary, words binary"
_SCORED = """documents array<struct<row: long, id: long, trained: boolean, n_tokens: long, n_known: long, base_score: double, score: double>>,
    contexts array<struct<before: long, share: double, p: double>>, missed array<struct<row: long, before: long, times: long>>"""


def _pack(values: np.ndarray, compressor=zstandard.ZstdCompressor(level=1)) -> bytes:
    """Numbers, compressed with their first bytes together, then their second ones, and so on."""
    return compressor.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


class _Hashes(dict):
    """Hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _block(pieces: list[tuple[int, int | None, bool, np.ndarray]]) -> pa.RecordBatch:
    words, tokens = np.unique(np.concatenate([p[3] for p in pieces]), return_inverse=True)
    rows, ids, trained, _ = zip(*pieces)
    lengths = [len(p[3]) - 1 for p in pieces]
    values = [rows, ids, trained, lengths, sum(lengths), _pack(tokens.astype(np.uint32)), _pack_sorted(words)]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      ["rows", "ids", "trained", "lengths", "n_tokens", "tokens", "words"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents. Each piece of a document starts with the token before it."""
    hashes, pieces, size = _Hashes(), [], 0
    for batch in batches:
        for row, key, trained, text in zip(*(batch[c] for c in ("row", "id", "trained", "text"))):
            words = (text.as_py() or b"").lower().split()
            tokens = np.fromiter((START, *map(hashes.__getitem__, words), END), np.uint64, len(words) + 2)
            for start in range(0, len(tokens) - 1, BLOCK_TOKENS):
                piece = tokens[start : start + BLOCK_TOKENS + 1]
                pieces.append((row.as_py(), key.as_py(), trained.as_py(), piece))
                size += len(piece)
                if size >= BLOCK_TOKENS:
                    yield _block(pieces)
                    pieces, size = [], 0
    if pieces:
        yield _block(pieces)


class _Opened:
    """The tokens of a block: ``word`` and ``before`` number its distinct ``words``."""

    def __init__(self, block: dict):
        self.words = _unpack_sorted(block["words"])
        tokens, lengths = _unpack(block["tokens"], np.uint32), np.array(block["lengths"])
        self.document = np.repeat(np.arange(len(lengths)), lengths)
        self.trained = np.array(block["trained"])[self.document]
        heads = np.cumsum(lengths + 1) - lengths - 1
        follows = np.ones(len(tokens), bool)
        follows[heads] = False
        self.word, self.before = tokens[follows], tokens[:-1][follows[1:]]
        # A document begins once, in the piece that starts with START.
        begun = np.array(block["trained"]) & (self.words[tokens[heads]] == START)
        self.word_counts = np.bincount(self.word, self.trained, len(self.words)) + np.bincount(tokens[heads], begun, len(self.words))
        mixed = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        self.pairs, self.first, self.pair = np.unique(mixed ^ mixed >> np.uint64(32), return_index=True, return_inverse=True)


def _questions(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words (size 1) and pairs (size 2), cut by the part of the count table that holds them."""
    edges = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            opened, out = _Opened(block), []
            for size, keys, counts in ((1, opened.words, opened.word_counts), (2, opened.pairs, np.bincount(opened.pair, opened.trained))):
                counts = counts.astype(np.uint32)
                for part, (a, b) in enumerate(pairwise([0, *np.searchsorted(keys, edges).tolist(), len(keys)])):
                    if a < b:
                        out.append((size, part, block["block"], _pack_sorted(keys[a:b]), _pack(counts[a:b])))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], ["size", "part", "block", "keys", "counts"])


def _answers(questions: pa.Table) -> pa.Table:
    """Counts over all blocks, in the order each block asked; the first block that asks owns the n-gram.

    A value is twice the count, plus one for the owner. ``seen`` describes the part, in one of its
    rows: how many n-grams occur once, twice and so on, how many occur at all, and all occurrences.
    """
    questions = questions.sort_by("block")
    keys = [_unpack_sorted(k.as_py()) for k in questions["keys"]]
    grams, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpack(c.as_py(), np.uint32) for c in questions["counts"]])).astype(np.uint64)
    values = counts[at] * np.uint64(2)
    values[first] += np.uint64(1)
    counted = counts[grams != START]
    seen = [*(int((counted == r).sum()) for r in range(1, TRUSTED + 2)), int((counted > 0).sum()), int(counted.sum())]
    packed = [_pack(v) for v in np.split(values, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"size": questions["size"], "part": questions["part"], "block": questions["block"], "values": pa.array(packed, pa.binary()),
                     "seen": pa.array([seen] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})


def discounts(seen: list[int]) -> list[float | None]:
    """Share that is kept of counts 1 to ``TRUSTED``, by Good-Turing with Katz's correction.

    ``seen`` tells how many n-grams occur once, twice and so on, up to ``TRUSTED + 1`` times. None
    stands where these do not allow an estimate; such counts, like all higher ones, give up half
    an occurrence, so every context has something left for words not seen in it.
    """
    kept: list[float | None] = [None] * TRUSTED
    if all(seen[: TRUSTED + 1]):
        common = (TRUSTED + 1) * seen[TRUSTED] / seen[0]
        for r in range(1, TRUSTED + 1):
            share = ((r + 1) * seen[r] / seen[r - 1] / r - common) / (1 - common) if common < 1 else 0
            kept[r - 1] = share if 0 < share < 1 else None
    return kept


def _discounted(counts: np.ndarray, kept: list[float | None]) -> np.ndarray:
    out = np.maximum(counts - 0.5, 0)
    for r, share in enumerate(kept, 1):
        if share is not None:
            out[counts == r] = r * share
    return out


def _structs(**columns) -> pa.Array:
    """One list of structs."""
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _scored(batches: Iterable[pa.RecordBatch], kept: dict[int, list[float | None]], total: int, vocabulary: int, unknown: float) -> Iterator[pa.RecordBatch]:
    """Scores of each block's documents but for backoff weights, its part of those weights, and where they are missing."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            opened = _Opened(block)
            values = {n: np.concatenate([_unpack(a["values"], np.uint64) for a in block["answers"] if a["size"] == n]) for n in (1, 2)}
            word_count, pair_count = ((values[n] >> np.uint64(1)).astype(np.float64) for n in (1, 2))
            p = _discounted(word_count, kept[1]) / max(total, 1)
            before, word = opened.before[opened.first], opened.word[opened.first]
            share = _discounted(pair_count, kept[2]) / np.maximum(word_count[before], 1)

            own = (values[2] & np.uint64(1) > 0) & (pair_count > 0)
            shares, ps = (np.bincount(before[own], x[own], len(p)) for x in (share, p[word]))
            context = np.flatnonzero(shares)

            backed_off = np.where(word_count[word] > 0, p[word], unknown)
            score = np.log10(np.where(pair_count > 0, share, backed_off))[opened.pair]
            base = np.log10((word_count + 0.1) / (total + 0.1 * (vocabulary + 1)))[opened.word]
            missing = (pair_count[opened.pair] == 0) & (word_count[opened.before] > 0)
            missed, times = np.unique(opened.document[missing] << 32 | opened.before[missing], return_counts=True)

            def per_document(x: np.ndarray) -> np.ndarray:
                return np.bincount(opened.document, x, len(block["rows"]))

            hashes = opened.words.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                _structs(row=block["rows"], id=pa.array(block["ids"], pa.int64()), trained=block["trained"], n_tokens=np.array(block["lengths"], np.int64),
                         n_known=per_document(word_count[opened.word] > 0).astype(np.int64), base_score=per_document(base), score=per_document(score)),
                _structs(before=hashes[context], share=shares[context], p=ps[context]),
                _structs(row=np.array(block["rows"])[missed >> 32], before=hashes[missed & 0xFFFFFFFF], times=times.astype(np.int64)),
            ], ["documents", "contexts", "missed"])


def score_documents(docs: DataFrame, trained: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its log10 probability ``score``.

    ``trained`` tells which documents the model learns from; null counts as true. Beside the score
    stand the number of tokens, how many of them are words known from training, and the score of
    a plain model of single words that adds 0.1 to each count. A null or empty text is only its
    end. Repeated rows count, and are scored, each by itself. Words and pairs are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                         F.coalesce(trained, F.lit(True)).alias("trained"), F.col(text_column).cast("binary").alias("text"))
    blocks = stored(source.mapInArrow(_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "word-blocks")

    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // PART_TOKENS)
    questions = blocks.mapInArrow(partial(_questions, parts=parts), "size int, part int, block long, keys binary, counts binary")
    answers = stored(questions.groupBy("size", "part").applyInArrow(
        _answers, "size int, part int, block long, values binary, seen array<long>"), "ngram-counts")

    sums = answers.where("seen is not null").groupBy("size").agg(F.array(*(F.sum(F.col("seen")[i]) for i in range(TRUSTED + 3))).alias("seen"))
    seen = {1: [0] * (TRUSTED + 3), 2: [0] * (TRUSTED + 3)} | {r["size"]: r.seen for r in sums.collect()}
    kept = {n: discounts(seen[n]) for n in seen}
    vocabulary, train_tokens = seen[1][-2:]
    # What the discounts took from known words is left for unknown ones.
    trusted = sum((r * (1 - share) if share is not None else 0.5) * n for r, (share, n) in enumerate(zip(kept[1], seen[1]), 1))
    unknown = (trusted + 0.5 * (vocabulary - sum(seen[1][:TRUSTED]))) / train_tokens if train_tokens else 1.0

    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("size", "part", "values"))).alias("answers"))
    scored = stored(blocks.join(by_block, "block").mapInArrow(
        partial(_scored, kept=kept, total=train_tokens, vocabulary=vocabulary, unknown=unknown), _SCORED), "block-scores")

    weights = scored.select(F.inline("contexts")).groupBy("before").agg(((1 - F.sum("share")) / (1 - F.sum("p"))).alias("weight"))
    backoff = scored.select(F.inline("missed")).join(weights, "before").groupBy("row").agg(F.sum(F.col("times") * F.log10("weight")).alias("backoff"))
    return (
        scored.select(F.inline("documents")).groupBy("row", "id", "trained")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
        .join(backoff, "row", "left")
        .select("id", "trained", "n_tokens", "n_known", "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
                F.lit(train_tokens).cast("long").alias("train_tokens"))
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of them are held out of training."""
    scored = score_documents(read_table(spark, data_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
