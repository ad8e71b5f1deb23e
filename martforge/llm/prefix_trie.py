"""The trie of conversation beginnings: which turns are shared, by how many, and what sharing saves.

Every conversation becomes a path of digests, each of all turns so far, so equal digests mean equal
beginnings. Sorted paths put the members of every node side by side. For neighbouring paths the
number of turns they share is known, and a sparse table gives the least such number over any range.
With it every candidate, a place where paths part or end, finds how far its node reaches to the
left and to the right by two binary searches of its own.

Sorted conversations are searched in blocks. A node that reaches over the edge of a block has a part
in each; all its figures are sums or minima, so parts are simply added up by node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import stored
from martforge.session import checkpoint_root

ROOT = bytes(16)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the digests of its beginnings, joined, and the number of words of each turn."""
    for batch in batches:
        paths, words = [], []
        for turns in batch["turns"].to_pylist():
            digest, path = ROOT, []
            for turn in turns or ():
                digest = xxhash.xxh3_128_digest(digest + turn["digest"])
                path.append(digest)
            paths.append(b"".join(path))
            words.append(np.array([t["words"] for t in turns or ()], np.int64).tobytes())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary()), pa.array(words, pa.binary())], ["conv_id", "path", "words"])


def shared_turns(left: bytes, right: bytes) -> int:
    """How many turns two paths have in common. Digests that differ once differ from there on."""
    size = min(len(left), len(right)) // 16 * 2
    same = np.frombuffer(left, np.uint64, size) == np.frombuffer(right, np.uint64, size)
    return int(same.reshape(-1, 2).all(1).sum())


class RangeMinimum:
    """Least values over ranges, by a sparse table of ranges whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def over(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least of the values from ``low`` up to, without, ``high``."""
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), self.rows[0].dtype)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.rows[k][low[here]], self.rows[k][high[here] - (1 << k)])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """From ``at``, how far one can go (``step`` 1: right, -1: left) over values of at least ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.rows))):
            row, size = self.rows[k], 1 << k
            low = at if step > 0 else at - size
            inside = (low >= 0) & (low < len(row))
            go = inside & (row[np.where(inside, low, 0)] >= least)
            at += np.where(go, step * size, 0)
        return at


def _block_nodes(block: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """Every node's part in a block; ``before`` and ``after`` turns are shared with the rows around it (-1: none)."""
    ids, paths = block["conv_id"].to_numpy(), block["path"].to_pylist()
    n = len(ids)
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.array([len(p) // 16 for p in paths])
    start = np.cumsum(sizes) - sizes
    sums = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(block["words"].to_pylist()), np.int64))])

    row = np.repeat(np.arange(n), sizes)
    turn = np.arange(len(row)) - start[row]
    other = np.where((row > 0) & (turn < sizes[row - 1]), start[row - 1] + turn, -1)
    same = (other >= 0) & (digests[other] == digests).all(1) if len(row) else np.zeros(0, bool)
    shared = np.bincount(row, same, n).astype(np.int64)  # turns shared with the row before
    shared[0] = before

    # Candidates: where a path ends, and where it parts from the one before. Ranges end at the block's edges.
    ranges = RangeMinimum(np.concatenate([[-1], shared[1:], [-1]]))
    parting = np.arange(1, n)
    at, depth = np.concatenate([np.arange(n), parting]), np.concatenate([sizes, shared[1:]])
    low = ranges.reach(at + 1, depth, -1) - 1
    high = ranges.reach(at + 1, depth, 1)
    children = np.concatenate([np.zeros(n, np.int64), sizes[1:] > shared[1:]])
    ends = np.concatenate([np.ones(n, np.int64), np.zeros(n - 1, np.int64)])
    (low, depth), which = np.unique(np.stack([low, depth]), axis=1, return_inverse=True)
    which = which.ravel()
    reach = np.zeros(len(low), np.int64)
    reach[which] = high
    children, ends = (np.bincount(which, x, len(low)).astype(np.int64) for x in (children, ends))

    # Nodes between a candidate and the next one above it have the same members.
    edge = np.concatenate([[-1], shared[1:], [-1]])
    above = np.maximum(edge[low], edge[reach])
    each = np.repeat(np.arange(len(low)), depth - above)
    own = np.cumsum(depth - above)[each] - 1 - np.arange(len(each)) == 0
    depths = above[each] + 1 + np.arange(len(each)) - np.repeat(np.cumsum(depth - above) - (depth - above), depth - above)
    low, high = low[each], reach[each]
    children = np.where(own, children[each], 0) + ((sizes[low] > depths) & (shared[low] <= depths))

    # Saved: words of all members from the node's own turn on, less those of every distinct turn once.
    total = sums[start + sizes] - sums[start]
    fresh = sums[start + sizes] - sums[start + np.maximum(shared, 0)]
    above_words = sums[start[low] + np.maximum(depths - 1, 0)] - sums[start[low]]
    first = np.where(shared[low] < depths, sums[start[low] + np.maximum(depths - 1, 0)] - sums[start[low] + np.maximum(shared[low], 0)], 0)
    running = np.concatenate([[0], np.cumsum(total - fresh)])
    saved = running[high] - running[low] - (high - low) * above_words + first
    leaf = np.concatenate([[0], np.cumsum(np.concatenate([shared[1:], [after]]) < sizes)])

    def keys(depth: np.ndarray) -> np.ndarray:
        found = np.zeros((len(depth), 2), np.uint64)
        deep = depth > 0
        found[deep] = digests[(start[low] + depth - 1)[deep]]
        return found.view(np.int64)

    node, parent = keys(depths), keys(depths - 1)
    # The conversations that end here stand first. If they may go on beyond the block, their ids are joined later.
    listed, digest = [None] * len(low), [None] * len(low)
    for i in np.nonzero(own & (ends[each] > 0))[0].tolist():
        a, b = int(low[i]), int(low[i] + ends[each[i]])
        text = ",".join(map(str, ids[a:b].tolist())).encode()
        if (a == 0 and before >= depths[i]) or (b == n and after >= depths[i]):
            listed[i] = text
        else:
            digest[i] = hashlib.sha256(text).hexdigest()
    columns = [node[:, 0], node[:, 1], parent[:, 0], parent[:, 1], depths, RangeMinimum(ids).over(low, high),
               high - low, children, leaf[high] - leaf[low], saved, ids[low]]
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns), pa.array(listed, pa.binary()), pa.array(digest, pa.string())],
        ["h1", "h2", "p1", "p2", "depth", "conv_id", *SUMS, "first_id", "listed", "digest"])


def _nodes(batches: Iterable[pa.RecordBatch], edges: dict[int, tuple[int, int]], block_turns: int) -> Iterator[pa.RecordBatch]:
    before, after = edges.get(TaskContext.get().partitionId(), (-1, -1))
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b["words"].nbytes for b in held) >= 8 * block_turns:
            block = pa.Table.from_batches(held)
            between = shared_turns(block["path"][-1].as_py(), batch["path"][0].as_py())
            yield from _block_nodes(block, before, between)
            before, held = between, []
        held.append(batch)
    if held:
        yield from _block_nodes(pa.Table.from_batches(held), before, after)


def _joined_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids from sorted parts, one part in memory at a time."""
    key, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"h1": key[0], "h2": key[1], "joined": digest.hexdigest()}])

    for batch in batches:
        for h1, h2, text in zip(*(batch[c] for c in ("h1", "h2", "listed"))):
            if key != (h1.as_py(), h2.as_py()):
                if key:
                    yield done()
                key, digest = (h1.as_py(), h2.as_py()), hashlib.sha256(text.as_py())
            else:
                digest.update(b"," + text.as_py())
    if key:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 1 << 18) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role`` and ``text`` (null: empty); turns
    that tie are ordered by role, then by a hash of the text. ``conversations`` may list further ids, in ``conv_id``, of
    conversations without turns; they only begin with the empty beginning. Rows without an id take
    no part; repeated rows are repeated turns; without conversations there are no rows. A task
    holds about ``block_turns`` turns at once.

    Returns ``conv_id`` (the smallest member, a conversation that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children from
    here on), ``saved_tokens`` (words from here on that members repeat) and ``ends_sha256`` (of the ids
    that end here, ascending, with commas between them).
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    plain = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        plain = plain.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # Ties between equal paths go by id, so a path that very many conversations share is spread over partitions.
    paths = (whole.mapInArrow(_paths, "conv_id long, path binary, words binary")
             .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint())

    # The first and last path of each partition tell how many turns are shared across its edges.
    ends = paths.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last")).sort("part").collect()
    between = [-1, *(shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(ends, ends[1:])), -1]
    edges = {r.part: (between[i], between[i + 1]) for i, r in enumerate(ends)}

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _nodes(batches, edges, block_turns)

    longs = ["h1", "h2", "p1", "p2", "depth", "conv_id", *SUMS, "first_id"]
    parts = stored(paths.mapInArrow(nodes, ", ".join(f"{c} long" for c in longs) + ", listed binary, digest string"), "trie-parts")
    joined = (
        parts.where(F.col("listed").isNotNull()).select("h1", "h2", "first_id", "listed")
        .repartition("h1", "h2").sortWithinPartitions("h1", "h2", "first_id")
        .mapInArrow(_joined_ends, "h1 long, h2 long, joined string")
    )
    merged = parts.groupBy("h1", "h2", "p1", "p2", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS], F.max("digest").alias("digest"))
    parents = merged.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id"))
    return (
        merged.join(joined, ["h1", "h2"], "left").join(parents, ["p1", "p2"], "left")
        .select("conv_id", "depth", above.alias("parent_conv_id"), *SUMS,
                F.coalesce("joined", "digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    )
