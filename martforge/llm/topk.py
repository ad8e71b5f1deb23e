"""Exact top-k search by histogram selection.

Vectors are packed into blocks, and every query block is scored against every block with one
matrix product. The first passes keep no scores, only counts of scores per range, which add up to
one histogram per query; each pass looks closer at the range that holds the query's k-th best
score. Once few scores can be in question, a last pass returns those at or above that range and
ranks them, ties to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.common import read_table, stored

#: Vectors in a block: bounds the matrix of scores that a task holds.
BLOCK = 2048
#: Ranges per histogram.
RANGES = 256
#: Scores and components from here on do not fit; a little below 2**63, so that doubles can tell.
LARGEST = 2.0**63 - 1024
BLOCK_SCHEMA = "size int, ids binary, vectors binary, longest double"


def _blocks(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Whole numbers floor(scale * x), packed; vectors with null or non-finite components are left out."""
    for batch in batches:
        by_size: dict[int, tuple[list, list]] = {}
        for id_, vector in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
            if id_ is None or not vector or None in vector:
                continue
            values = np.array(vector, np.float64)
            if np.isfinite(values).all():
                ids, vectors = by_size.setdefault(len(vector), ([], []))
                ids.append(id_)
                vectors.append(np.floor(scale * values))
                if np.abs(vectors[-1]).max() >= LARGEST:
                    raise OverflowError(f"vector {id_}: a scaled component does not fit in 64 bits")
        rows = []
        for size, (ids, vectors) in by_size.items():
            for start in range(0, len(ids), BLOCK):
                part = np.stack(vectors[start : start + BLOCK])
                longest = float(np.sqrt((part * part).sum(1).max()))
                rows.append((size, np.array(ids[start : start + BLOCK], np.int64).tobytes(), part.astype(np.int64).tobytes(), longest))
        columns = list(zip(*rows)) if rows else [[]] * 4
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["size", "ids", "vectors", "longest"])


def _scores(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Per pair of blocks: the row, query ids, candidate ids and scores; a query's own row scores least."""
    for row in batch.to_pylist():
        if row["q_size"] != row["size"]:
            continue
        queries, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
        a = np.frombuffer(row["q_vectors"], np.int64).reshape(len(queries), -1)
        b = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
        own = queries[:, None] == ids[None, :]
        about, most = a.astype(np.float64) @ b.T.astype(np.float64), row["longest"] * row["q_longest"]
        if most < 2**52:
            scores = about.astype(np.int64)  # doubles hold every partial sum
        else:
            scores = a @ b.T  # right to the last bit wherever the score itself fits
            for q, c in zip(*np.nonzero(~own & (np.abs(about) + most * a.shape[1] * 2.0**-50 >= LARGEST))):
                if abs(sum(x * y for x, y in zip(a[q].tolist(), b[c].tolist()))) >= LARGEST:
                    raise OverflowError(f"the score of vectors {queries[q]} and {ids[c]} does not fit in 64 bits")
        scores[own] = np.iinfo(np.int64).min
        yield row, queries, ids, scores


def _histograms(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Counts per query and range, from the best range down to the one that holds this block's k-th.

    Range ``RANGES`` counts the scores above all ranges.
    """
    for batch in batches:
        for row, queries, _, scores in _scores(batch):
            low, width = (np.array(row[c], np.int64)[:, None] for c in ("low", "width"))
            inside = scores >= low
            above = np.maximum(scores, low).view(np.uint64) - low.view(np.uint64)  # unsigned: up to twice the largest score
            ranges = np.minimum(above // width.view(np.uint64), np.uint64(RANGES)).astype(np.int64)
            at = (np.arange(len(queries))[:, None] * (RANGES + 1) + ranges)[inside]
            counts = np.bincount(at, minlength=len(queries) * (RANGES + 1)).reshape(-1, RANGES + 1)
            better = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            q, r = np.nonzero((counts > 0) & (better < k))
            block = np.full(len(q), row["block"])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (block, q, r, counts[q, r])], ["block", "query", "range", "n"])


def _refined(batches: Iterable[pa.RecordBatch], k: int, enough: int) -> Iterator[pa.RecordBatch]:
    """Query blocks whose bounds have moved to the range that holds each k-th best score."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            low, width = np.array(row["low"], np.int64), np.array(row["width"], np.int64)
            counts = np.zeros((len(low), RANGES + 1), np.int64)
            for cell in row.pop("counts") or ():
                counts[cell["query"], cell["range"]] = cell["n"]
            reached = counts[:, ::-1].cumsum(1)[:, ::-1]
            found = reached[:, 0] >= k  # else all candidates are wanted
            at = (reached >= k).sum(1) - 1
            row["low"] = np.where(found, low + at * width, low).tolist()
            few = reached[np.arange(len(low)), np.maximum(at, 0)] <= enough
            row["open"] = bool((found & ~few & (width > 1)).any())
            row["width"] = np.where(found, -(-width // RANGES), width).tolist()
        yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "counts"]))


def _best(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The block's k best candidates per query among those at or above the query's bound."""
    for batch in batches:
        for row, queries, ids, scores in _scores(batch):
            q, c = np.nonzero((scores >= np.array(row["low"], np.int64)[:, None]) & (scores > np.iinfo(np.int64).min))
            order = np.lexsort((ids[c], -scores[q, c], q))
            q, c = q[order], c[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, c = q[first], c[first]
            yield pa.RecordBatch.from_arrays([pa.array(queries[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, enough: int = 64,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Components are scaled and rounded down first, so scores are whole numbers and exact. A query
    is compared with every row that has another id and as many components. Rows with a null id,
    or a vector that is null, empty or holds null or non-finite components, take no part; a scaled
    component or a score that does not fit in 64 bits raises an error. An id
    that occurs several times among the queries is asked once, with its smallest vector; among
    candidates every row counts. Refinement ends when at most ``enough`` scores are in question
    for each query, or when a range is a single score.
    """
    spark = vectors.sparkSession
    plain = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    packing = partial(_blocks, scale=scale)
    blocks = stored(vectors.select(*plain).mapInArrow(packing, BLOCK_SCHEMA).repartition(spark.sparkContext.defaultParallelism), "vector-blocks")
    longest = blocks.agg(F.max("longest")).first()[0] or 0.0
    asked = queries.select(*plain).groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(packing, BLOCK_SCHEMA)

    # No inner product exceeds the product of the lengths, so the first ranges cover every score.
    reach = F.ceil(F.least(F.col("longest") * longest + 1, F.lit(LARGEST)))
    times = F.expr("length(ids) div 8").cast("int")
    state = stored(asked.select(
        F.monotonically_increasing_id().alias("block"), *[F.col(c).alias(f"q_{c}") for c in ("size", "ids", "vectors", "longest")],
        F.array_repeat(-reach, times).alias("low"), F.array_repeat(F.floor(reach / (RANGES // 2)) + 1, times).alias("width"), F.lit(True).alias("open"),
    ), "query-blocks")

    while not state.where("open").isEmpty():
        # Every query against every row, block by block: the search as asked for, in few large pairs.
        counts = (
            state.where("open").crossJoin(blocks)
            .mapInArrow(partial(_histograms, k=k), "block long, query long, range long, n long")
            .groupBy("block", "query", "range").agg(F.sum("n").alias("n"))
            .groupBy("block").agg(F.collect_list(F.struct("query", "range", "n")).alias("counts"))
        )
        state = stored(state.where("open").join(counts, "block", "left").mapInArrow(partial(_refined, k=k, enough=enough), state.schema)
                       .unionByName(state.where("NOT open")), "query-blocks")

    best = state.crossJoin(blocks).mapInArrow(partial(_best, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
