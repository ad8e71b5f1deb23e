"""Passages that recur across documents, found by searching compressed text indexes.

Every window of words is filed under its anchor, the shingle in it with the smallest hash, so equal
windows of any two documents are filed together. Only anchors found in several documents matter;
the passages around them are dealt to shards by anchor, each distinct passage once, with the
smallest id that holds it.

A shard is an FM-index: the Burrows-Wheeler transform of its passages in a wavelet tree of packed
bits. Passages are streamed through it backwards, all at once; every step is one backward search
step and gives the place of the next window among all windows in sorted order, and with it the
smallest document that the window starts in.

An anchor with very many distinct passages, such as a phrase that a third of all documents quote in
other words, would overfill its shard. Its windows are filed one by one under themselves instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from martforge.llm.common import read_table, stored

#: Stands for a null document id: smaller than any other.
NO_ID = -(1 << 63)
#: Bytes of text whose anchors are looked for at once.
TOGETHER = 1 << 22
#: Distinct passages of one anchor above which each window is filed under itself.
CROWDED = 4096
#: Windows, repeats included, for each shard.
SHARD_WINDOWS = 1 << 19


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(32)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(left) + right)


def _rolling(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """``join`` over every ``length`` neighbouring values, by doubling; the last part may overlap."""
    size = 1
    while 2 * size <= length:
        values = join(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return join(values[:-rest], values[rest:]) if rest else values


def _anchored(texts: list[bytes], window: int) -> np.ndarray:
    """Rows of text number, first window, number of windows, anchor, and a hash of the words they span."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    whole = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
    if len(whole) < window:
        return np.zeros((0, 5), np.int64)
    shingle = max(1, window * 3 // 8)
    anchors = _rolling(_rolling(whole, shingle, _pair), window - shingle + 1, np.minimum)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    starts = np.cumsum(sizes) - sizes
    at = np.arange(len(anchors)) - starts[owner]
    inside = at + window <= sizes[owner]
    owner, at, anchors = owner[inside], at[inside], anchors[inside]
    if not len(at):
        return np.zeros((0, 5), np.int64)
    # A new row starts with each document and anchor, and after as many windows as an anchor fits in.
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    begun = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    first = np.nonzero((np.arange(len(at)) - begun) % (window - shingle + 1) == 0)[0]
    count = np.diff(first, append=len(at))
    # The hash of a span is a difference of running sums, shifted to its start.
    base = np.full(len(whole) + 1, 0xD1342543DE82EF95, np.uint64)
    back = np.full(len(whole) + 1, pow(0xD1342543DE82EF95, -1, 1 << 64), np.uint64)
    base[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(whole * np.cumprod(base)[:-1])])
    low = starts[owner[first]] + at[first]
    span = (sums[low + count + window - 1] - sums[low]) * np.cumprod(back)[low]
    return np.stack([owner[first], at[first], count, anchors[first].view(np.int64), span.view(np.int64)], 1)


def _anchors(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() or b"" for x in batch["text"]]
        ids, versions = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "version"))
        start = size = 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size > TOGETHER or at == len(texts):
                found = _anchored(texts[start:at], window)
                columns = [ids[start + found[:, 0]], versions[start + found[:, 0]], *found[:, 1:].T]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "version", "first", "n", "anchor", "span"])
                start, size = at, 0


def _passages(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The marked passages' words; those of crowded anchors window by window."""
    names = ["place", "id", "first", "anchor", "h1", "h2", "passage"]
    for batch in batches:
        rows = []
        for doc in batch.to_pylist():
            words = doc["text"].split()
            for mark in doc["marks"]:
                first, n, anchor = mark["first"], mark["n"], mark["anchor"]
                for at, count in [(first + i, 1) for i in range(n)] if mark["crowded"] else [(first, n)]:
                    passage = b" ".join(words[at : at + count + window - 1])
                    digest = xxhash.xxh3_128_digest(passage)
                    h1, h2 = (int.from_bytes(x, "big", signed=True) for x in (digest[:8], digest[8:]))
                    rows.append((doc["place"], doc["id"], at, h1 if mark["crowded"] else anchor, h1, h2, passage))
        columns = list(zip(*rows)) if rows else [[]] * 7
        kinds = [pa.int64()] * 6 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


class WaveletTree:
    """Counts of a symbol before any place of a sequence; a packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols >> shift & 1
            packed = np.zeros(-(-(len(bits) + 1) // 64) * 8, np.uint8)
            packed[: -(-len(bits) // 8)] = np.packbits(bits.astype(bool), bitorder="little")
            packed = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((shift, packed, before, int((bits == 0).sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the next ``symbols`` from ``at`` on stand once the sequence is sorted by bits."""
        for shift, packed, before, zeros in self.levels:
            block = at >> 6
            below = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(below)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """An FM-index of passages that knows the smallest document of every window.

    Places in it are those of all windows in sorted order. Sorting looks no further than a window,
    so equal windows form one class.
    """

    def __init__(self, words: np.ndarray, holders: np.ndarray, window: int):
        """``words`` are numbers from 1, with a 0 after each passage; ``holders`` has each word's document."""
        self.window = window
        size, ranks = 1, words
        while 2 * size < window:
            ranks = self._ranked(ranks, size)
            size *= 2
        order = np.argsort(self._ranked(ranks, window - size), kind="stable")
        same = [self._follow(ranks, order, depth - size) for depth in (window - 1, window)]
        firsts = [np.maximum.accumulate(np.where(s, 0, np.arange(len(order)))) for s in same]
        #: The first place whose window agrees in all words, and in all but the last one.
        self.shorter = firsts[0]
        starts = np.nonzero(~same[1])[0]
        self.holders = np.minimum.reduceat(holders[order], starts)
        self.group = np.cumsum(~same[1]) - 1
        before = words[order - 1]
        self.tree = WaveletTree(before)
        # Sorting by bits puts a symbol's first occurrence here; sorting windows puts it there.
        symbols = np.arange(words.max() + 1)
        counts = np.bincount(words, minlength=len(symbols))
        self.shift = np.cumsum(counts) - counts - self.tree.place(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _ranked(ranks: np.ndarray, apart: int) -> np.ndarray:
        """Ranks of pairs of ranks that stand ``apart``."""
        later = np.concatenate([ranks[apart:], np.zeros(apart, ranks.dtype)])
        return np.unique(ranks * (ranks.max() + 1) + later, return_inverse=True)[1]

    @staticmethod
    def _follow(ranks: np.ndarray, order: np.ndarray, apart: int) -> np.ndarray:
        """Whether each place's words equal those of the place before."""
        later = np.concatenate([ranks[apart:], np.zeros(apart, ranks.dtype)])
        return np.concatenate([[False], (np.diff(ranks[order]) == 0) & (np.diff(later[order]) == 0)])

    def search(self, words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The smallest document of each window of indexed passages, by the place of the window's first word."""
        out = np.zeros(len(words), np.int64)
        longest_first = np.argsort(-sizes, kind="stable")
        ends, sizes = ends[longest_first], sizes[longest_first]
        at = np.zeros(len(ends), np.int64)
        for step in range(1, int(sizes.max()) + 1):
            open_ = np.searchsorted(-sizes, -step, "right")
            at, word = at[:open_], ends[:open_] - step
            if step > self.window:
                at = self.shorter[at]  # forget the window's last word
            at = self.shift[words[word]] + self.tree.place(words[word], at)
            if step >= self.window:
                out[word] = self.holders[self.group[at]]
        return out


def _numbered(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, with a 0 after each passage, and the passages' lengths."""
    numbers: dict[bytes, int] = {b"": 0}
    split = [p.split() for p in passages]
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for p in split for w in (*p, b"")), np.int64)
    return words, np.array([len(p) for p in split])


def _first_holders(table: pa.Table, window: int) -> pa.Table:
    """Per distinct passage of a shard, runs of windows with the smallest document each starts in."""
    words, sizes = _numbered(table["passage"].to_pylist())
    index = PassageIndex(words, np.repeat(table["id"].to_numpy(), sizes + 1), window)
    ends = np.cumsum(sizes + 1) - 1
    found = index.search(words, ends, sizes)
    windows = sizes - window + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    holder = found[(ends - sizes)[owner] + offset]
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (holder[1:] != holder[:-1])
    first = np.nonzero(new)[0]
    return pa.table({"h1": table["h1"].take(owner[first]), "h2": table["h2"].take(owner[first]), "skip": offset[first],
                     "n": np.diff(first, append=len(owner)), "holder": holder[first]})


def repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``repeats``: first and last word, from 0, of passages seen before.

    A passage is ``window`` consecutive words, or several such that overlap, each found as it is in a
    document with a smaller id. Words are split at ASCII white space and compared exactly. Rows with
    equal ids never repeat each other; a null id is smaller than all others. Null and short texts have
    no repeats; an empty table gives an empty table.
    """
    plain = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64(text_column).alias("version"), F.col(text_column).cast("binary").alias("text"))
    anchors = plain.select("id", "version", "text").mapInArrow(
        partial(_anchors, window=window), "id long, version long, first long, n long, anchor long, span long")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("rows"), F.min("span").alias("one"), F.max("span").alias("other"))
        .where("low < high").select("anchor", ((F.col("rows") > CROWDED) & (F.col("one") != F.col("other"))).alias("common"))
    )
    marked = stored(anchors.join(shared, "anchor"), "passage-marks")
    crowded = marked.where("common").groupBy("anchor", "span").count().groupBy("anchor").count().where(F.col("count") > CROWDED).select(
        "anchor", F.lit(True).alias("crowded"))
    marks = marked.join(crowded, "anchor", "left").groupBy("id", "version").agg(
        F.collect_list(F.struct("first", "n", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("marks"))
    # One join deals with all texts; afterwards only those with marks are looked at again.
    everything = stored(plain.join(marks, ["id", "version"], "left").select(F.monotonically_increasing_id().alias("place"), "row", "id", "marks"), "marked-texts")

    some = everything.where(F.col("marks").isNotNull())
    passages = some.select("place", "id", F.col("row")[text_column].cast("binary").alias("text"), "marks").mapInArrow(
        partial(_passages, window=window), "place long, id long, first long, anchor long, h1 long, h2 long, passage binary")
    shards = (marked.agg(F.sum("n")).first()[0] or 0) // SHARD_WINDOWS + 1

    def first_holders(table: pa.Table) -> pa.Table:
        return _first_holders(table, window)

    holders = (
        passages.groupBy("h1", "h2", "anchor").agg(F.min("id").alias("id"), F.first("passage").alias("passage"))
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        .applyInArrow(first_holders, "h1 long, h2 long, skip long, n long, holder long")
    )
    first = F.col("first") + F.col("skip")
    repeats = (
        passages.drop("passage", "anchor").join(holders, ["h1", "h2"]).where("holder < id")
        .groupBy("place").agg(F.collect_set(F.struct(first.alias("first"), (first + F.col("n") + (window - 2)).alias("last"))).alias("repeats"))
    )
    none = F.array().cast("array<struct<first: bigint, last: bigint>>")
    return everything.where(F.col("marks").isNull()).select("row", none.alias("repeats")).unionByName(
        some.join(repeats, "place", "left").select("row", F.coalesce("repeats", none).alias("repeats")))


def without_repeats(text: str | None, repeats: Iterable[dict]) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside its repeated passages."""
    words = (text or "").encode().split()
    gone = np.zeros(len(words) + 1, np.int64)
    for passage in repeats:
        gone[passage["first"]] += 1
        gone[passage["last"] + 1] -= 1
    return len(words), [words[i] for i in np.nonzero(np.cumsum(gone[:-1]) == 0)[0]] if gone.any() else words


@F.pandas_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept_sha256", StringType()))
def _digest(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, passages in zip(text, repeats):
        n, kept = without_repeats(whole, passages)
        rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


def document_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in passages seen before, and the SHA-256 of the others."""
    found = repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", _digest("row.text", "repeats").alias("d")).select("doc_id", "d.*")
