"""Line deduplication across documents.

A line that occurs in several documents stays in the document with the largest id only. Hashes
of lines are range-partitioned together with the document id and sorted by hash, document and
position, so each task streams over runs of equal lines and meets the document to keep first. A
line common enough to fill several partitions is simply spread over them: the few lines that
cross a partition's edge, at most one per edge, are totalled beforehand.

The result is a compressed bitmap of kept lines for each document that loses any, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from martforge.llm.common import read_table, whole_groups
from martforge.session import checkpoint_root

WHITE = b" \t\n\r\x0b\x0c"
#: Stands for a null document id while sorting: smaller than any other.
NO_ID = -(1 << 63)


def _line_hashes(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row per line long enough to count: two halves of the line's 128-bit hash, and its place."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, version, text in zip(batch["id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
            lines = (text.as_py() or b"").split(b"\n")
            for at, line in enumerate(lines):
                key = line.strip(WHITE).lower()
                if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                    digest = xxhash.xxh3_128_digest(key)
                    rows.append((int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True), doc, version, at, len(lines)))
        names = ["h1", "h2", "id", "version", "at", "n_lines"]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _dropped(batches: Iterable[pa.RecordBatch], min_docs: int, crossing: dict) -> Iterator[pa.RecordBatch]:
    """Lines to drop from one sorted partition; ``crossing`` holds the totals of lines shared with others."""
    for table in whole_groups(batches, ["h1", "h2"]):
        h1, h2, ids = (table[c].to_numpy() for c in ("h1", "h2", "id"))
        new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
        first, group = np.nonzero(new)[0], np.cumsum(new) - 1
        keeper = ids[first]  # ids run downwards within a line
        other = new | np.concatenate([[True], ids[1:] != ids[:-1]])
        docs = np.bincount(group, weights=other)
        for edge in {0, len(first) - 1}:
            if total := crossing.get((int(h1[first[edge]]), int(h2[first[edge]]))):
                docs[edge], keeper[edge] = total
        drop = (docs[group] >= min_docs) & (ids != keeper[group])
        if drop.any():
            yield from table.select(["id", "version", "at", "n_lines"]).filter(pa.array(drop)).to_batches()


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """Compressed bits, one per line, set where the line stays."""
    out = []
    for n, gone in zip(n_lines, dropped):
        keep = np.ones(n, np.uint8)
        keep[np.asarray(gone, np.int64)] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(out)


def kept_lines(text: str, bitmap: bytes | None) -> tuple[int, list[str]]:
    """The number of lines of a text, and those its bitmap keeps (all, without a bitmap)."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return len(lines), lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
    return len(lines), [lines[i] for i in np.nonzero(keep)[0]]


def _identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row`` (the whole input row), its id, and a hash telling apart texts that share an id."""
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, version, bitmap`` for every document that loses lines; the others keep all.

    Lines are compared without white space at their ends and without regard to the case of A-Z;
    lines shorter than ``min_chars`` never count. A line found in at least ``min_docs`` documents
    is dropped from all but the one with the largest id, where all its copies stay. Rows with the
    same id count as one document; ``version`` is the hash of the text, which tells them apart.
    Rows with a null id form one document with the smallest id. Null texts are one empty line.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    found = (
        _identified(docs, id_column, text_column)
        .select("id", "version", F.col("text").cast("binary").alias("text"))
        .mapInArrow(partial(_line_hashes, min_chars=min_chars), "h1 long, h2 long, id long, version long, at long, n_lines long")
    )
    order = [F.col("h1"), F.col("h2"), F.col("id").desc(), F.col("version"), F.col("at")]
    lines = found.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    edges = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("h1", "h2")).alias("low"), F.max(F.struct("h1", "h2")).alias("high"))
    lows, highs = zip(*((tuple(r.low), tuple(r.high)) for r in edges.sort("part").collect())) if lines.head(1) else ((), ())
    shared = sorted({high for high, low in zip(highs, lows[1:]) if high == low})
    crossing = {}
    if shared:
        # At most one line per partition edge, so this table is as small as the number of partitions.
        few = F.broadcast(spark.createDataFrame(shared, "h1 long, h2 long"))
        totals = lines.join(few, ["h1", "h2"]).groupBy("h1", "h2").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
        crossing = {(r.h1, r.h2): (r.docs, r.keeper) for r in totals.collect()}

    dropped = lines.mapInArrow(partial(_dropped, min_docs=min_docs, crossing=crossing), "id long, version long, at long, n_lines long")
    return dropped.groupBy("id", "version").agg(F.max("n_lines").alias("n_lines"), F.collect_set("at").alias("gone")).select(
        "id", "version", _bitmap("n_lines", "gone").alias("bitmap"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, beside its ``text`` and its ``bitmap`` (null: all lines stay)."""
    return _identified(docs, id_column, text_column).join(bitmaps, ["id", "version"], "left").select("row", "text", "bitmap")


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The text without its dropped lines."""
    return pd.Series(["\n".join(kept_lines(t, b)[1]) for t, b in zip(text, bitmap)])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        length_column: str = "n_chars") -> DataFrame:
    """``docs`` without the lines that another document keeps; the length column, if any, follows."""
    rows = with_bitmaps(docs, keep_bitmaps(docs, id_column=id_column, text_column=text_column), id_column, text_column)
    text = F.when(F.col("bitmap").isNull(), F.col("text")).otherwise(kept_text("text", "bitmap"))
    changed = {text_column: F.col("kept"), length_column: F.char_length("kept").cast("long")}
    return rows.select("row", text.alias("kept")).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


@F.pandas_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("kept_sha256", StringType()))
def _line_digest(text: pd.Series, bitmap: pd.Series) -> pd.DataFrame:
    rows = []
    for t, b in zip(text, bitmap):
        n, kept = kept_lines(t, b)
        rows.append((n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256"])


def document_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = with_bitmaps(docs, keep_bitmaps(docs))
    return kept.select(F.col("row.doc_id"), _line_digest("text", "bitmap").alias("d")).select("doc_id", "d.*")
