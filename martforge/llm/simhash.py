"""SimHash near-duplicates, found by comparing fingerprints bit plane by bit plane.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints are linked if
they differ in at most ``radius`` bits; linked documents form groups.

Candidates: the 64 bits are cut into eight bytes. Fingerprints within the radius agree on all
but ``radius`` bytes, so each fingerprint is filed once for every choice of bytes to leave out,
under its remaining bytes. Within one file at most ``256 ** radius`` distinct fingerprints can
exist, whatever the corpus holds, so no group of copies can overfill a task.

Comparison: fingerprints of a file are laid out in blocks of 64, one machine word per bit plane.
One exclusive-or compares a fingerprint with a whole block; carry-save counters add up the 64
distances at once, and a comparison is abandoned once all of its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table, stored, whole_groups
from martforge.operators.components import connected_components

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Hashes whose bits are counted at once; bounds the memory a very long text takes.
CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words.

    A text with fewer words than a shingle is one shingle. A bit is set if it is set in more
    than half of the shingles' hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*(words[i:] for i in range(width)))))
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.uint64, min(CHUNK, total - start))
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total).view(np.int64)[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.array((fingerprint(x.as_py(), shingle_words) for x in batch["text"]), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"], values], ["id", "fingerprint"])


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of blocks of 64 fingerprints: shape (64 planes, blocks)."""
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, 64, 64)
    packed = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Per comparison, the bits of those of its 64 distances that exceed the radius."""
    more, same = over.copy(), ~over
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            same &= counters[place]
        else:
            more |= same & counters[place]
            same &= ~counters[place]
    return more


def _compare(planes: np.ndarray, prints: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows within the radius of each other between block ``left[i]`` and block ``right[i]``."""
    rows = (left[:, None] * 64 + np.arange(64)).ravel()
    blocks = np.repeat(right, 64)
    counters = [np.zeros(len(rows), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros(len(rows), np.uint64)
    for plane in range(64):
        asked = -(prints[rows] >> np.uint64(plane) & np.uint64(1))  # all ones where the bit is set
        carry = planes[plane, blocks] ^ asked
        for place, counter in enumerate(counters):
            counters[place], carry = counter ^ carry, counter & carry
        over |= carry
        if plane % 8 == 7:
            open_ = _exceeds(counters, over, radius) != ALL
            if not open_.all():
                rows, blocks, over = rows[open_], blocks[open_], over[open_]
                counters = [x[open_] for x in counters]
    near = ~_exceeds(counters, over, radius)
    hit, bit = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
    return rows[hit], blocks[hit] * 64 + bit


def link_prints(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within the radius of each other in sorted groups.

    Returns at most one link per row, enough to connect the same rows as all close pairs would.
    """
    size, blocks = len(prints), -(-len(prints) // 64)
    padded = np.concatenate([prints, np.repeat(prints[-1:], blocks * 64 - size)])
    ends = np.concatenate([groups, np.repeat(groups[-1:], blocks * 64 - size)]).reshape(-1, 64)
    planes, root = _planes(padded), np.arange(blocks * 64)
    for apart in range(blocks):
        # A group reaches from one block into another if it ends the first and starts the second.
        left = np.arange(blocks - apart)
        if apart:
            left = left[ends[: blocks - apart, -1] == ends[apart:, 0]]
            if not len(left):
                break
        for start in range(0, len(left), 4096):
            part = left[start : start + 4096]
            a, b = _compare(planes, padded, part, part + apart, radius)
            _unite(root, a, b)
    return prints, padded[root[:size]]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in ``root``, which names each row's smallest member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["left_out", "rest"]):
        left_out, rest = table["left_out"].to_numpy(), table["rest"].to_numpy()
        new = np.concatenate([[True], (left_out[1:] != left_out[:-1]) | (rest[1:] != rest[:-1])])
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        if shared.any():
            prints = table["fingerprint"].to_numpy()[shared].view(np.uint64)
            a, b = link_prints(prints, group[shared], radius)
            linked = a != b
            yield pa.RecordBatch.from_arrays([pa.array(x[linked].view(np.int64)) for x in (a, b)], ["a", "b"])


def near_duplicates(docs: DataFrame, radius: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row ``id, fingerprint, component`` per row of ``docs``.

    ``component`` is the smallest id in the group of linked documents. Texts that are null, empty
    or only white space have fingerprint 0 and are linked like any other; repeated rows are
    returned as often as they occur. Rows with a null id take part, but never name a group, so
    ``component`` is null where no member has an id. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    prints = stored(source.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "id long, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))

    masks = []
    for gone in combinations(range(8), radius):
        mask = int.from_bytes(bytes(0 if i in gone else 255 for i in range(8)), "little", signed=True)
        masks.append(F.col("fingerprint").bitwiseAND(F.lit(mask)))
    filed = (
        distinct.select("fingerprint", F.posexplode(F.array(*masks)).alias("left_out", "rest"))
        .repartition("left_out", "rest")
        .sortWithinPartitions("left_out", "rest")
    )
    roots = connected_components(filed.mapInArrow(partial(_links, radius=radius), "a long, b long"))

    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    return prints.join(grouped.join(named, "root").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, radius: int = 2, shingle_words: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that share an id one stays. Rows with a null id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, radius, shingle_words, id_column, text_column)
    first = groups.where("id = component").select(F.col("id").alias(id_column)).distinct()
    named = docs.join(first, id_column, "left_semi").dropDuplicates([id_column])
    return named.unionByName(docs.where(F.col(id_column).isNull()))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), radius=2, shingle_words=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
