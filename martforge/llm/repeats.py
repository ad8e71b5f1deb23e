"""Periodic runs: stretches in which a text says the same words over and over.

A text is cut into tiles once for every octave of periods ``size <= period < 2 * size``: a tile lies
around each boundary, a multiple of ``size``, and overlaps its neighbours. Tiles of one text go to
different tasks. A task finds the periods that hold around the boundary by two Z-functions, one of
the words after it and one of the words before it, read backwards. The fragments of a run are then
shuffled by document and period and stitched where they meet.

A run repeats each of its blocks one period later, so only tiles whose boundary starts such a block
are sent out. Most texts have none and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martforge.llm.common import stored

#: Bytes of text that are searched together for repeated blocks; bounds the arrays' size.
TOGETHER = 1 << 21
#: A run has at least this many periods, and at least this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
TILES = pa.list_(pa.struct([("size", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("words", pa.binary())]))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _boundaries(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per octave, the boundaries whose block of words comes again one period later, twice in a row.

    Those in the midst of a run with a shorter period, found before, are left out: periods made of it are no news.
    """
    hashes, size = _mixed(words), 1
    periods = np.zeros(len(words), np.int64)  # found so far, by boundary
    while LEAST_PERIODS * size <= longest:
        # Place i + size is compared with the one boundary that lies one period of this octave before it.
        again = hashes[size:] == np.repeat(hashes[::size], size)[: len(hashes) - size]
        twice = np.zeros(len(again), bool)
        twice[size:] |= again[:-size]
        twice[:-size] |= again[size:]
        places = np.nonzero(again & twice)[0]
        number, first = np.unique(places // size, return_index=True)
        at, known = number * size, periods[number]
        inside = (known > 0) & (at + size + known < len(hashes))
        for block in (at, at + size):
            inside[inside] = hashes[block[inside]] == hashes[(block + known)[inside]]
        number, first = number[~inside], first[~inside]
        periods[number] = places[first] - number * size + size
        yield size, number * size
        hashes = _mixed(hashes[:-size] + _mixed(hashes[size:] + np.uint64(size)))
        periods = periods[::2].copy()
        size *= 2


def _tiles(texts: list[bytes]) -> list[list[dict] | None]:
    """Per text, the tiles in which a run may be; null without any.

    Short texts are laid side by side, apart by numbers that occur once. Each starts at a multiple
    of its largest octave, so what is found in a text does not depend on the others.
    """
    parts, starts, end, longest = [], [], 0, 0
    for text in texts:
        words = text.split()
        found = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words))  # a word's first place
        step = 1 << max(0, (len(words) // LEAST_PERIODS).bit_length() - 1)
        gap = step - end % step
        parts += [-np.arange(end + 1, end + gap + 1), found]
        starts.append(end + gap)
        end += gap + len(words)
        longest = max(longest, len(words))
    if longest < LEAST_WORDS:
        return [None] * len(texts)
    words = np.concatenate([*parts, [-end - 1]])
    out: list[list[dict] | None] = [None] * len(texts)
    for size, boundaries in _boundaries(words, longest):
        for at, owner in zip(boundaries.tolist(), (np.searchsorted(starts, boundaries, "right") - 1).tolist()):
            start = starts[owner]
            stop = start + len(parts[2 * owner + 1])
            low = max(start, at - size)
            tile = words[low : min(stop, at + 4 * size)].astype(np.int32).tobytes()
            out[owner] = [*(out[owner] or ()), {"size": size, "at": at - start, "before": at - low, "words": tile}]
    return out


def _scan(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    """Rows with their tiles, or else their collapsed text; a batch leaves in parts, as soon as each is searched."""
    for batch in batches:
        texts = batch["row"].field(text_column).cast(pa.binary())
        part, start, size = [], 0, 0
        for at, text in enumerate(texts, 1):
            part.append(text.as_py() or b"")
            size += len(part[-1])
            if size > TOGETHER or at == len(texts):
                tiles = _tiles(part)
                whole = [None if tile else b" ".join(text.split()).decode() for text, tile in zip(part, tiles)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(start, at - start), pa.array(tiles, TILES), pa.array(whole, pa.string())], ["row", "tiles", "collapsed"])
                part, start, size = [], at, 0


def z_function(words: list) -> list[int]:
    """For each place, how many words from there on equal those at the start."""
    out, left, right = [len(words)] + [0] * (len(words) - 1), 0, 0
    for i in range(1, len(words)):
        same = min(right - i, out[i - left]) if i < right else 0
        while i + same < len(words) and words[same] == words[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        out[i] = same
    return out


def tile_fragments(words: list[int], before: int, size: int) -> Iterator[tuple[int, int, int]]:
    """``period, low, high`` for periods of one octave: words ``low`` to ``high`` around the boundary
    equal those one period later. Periods made of shorter ones are left to these."""
    after = z_function(words[before:])
    most = min(2 * size, len(after))
    back = words[: before + most][::-1]
    earlier = z_function([*words[:before][::-1], None, *back])[before + 1 :] if before else [0] * len(back)
    shorter = next((p for p in range(1, most) if p + after[p] >= 2 * size), most)
    for period in range(size, most):
        if after[period] >= size and (period == shorter or period % shorter):
            yield period, -min(earlier[most - period], before), min(after[period], 2 * size)


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for tile in batch.to_pylist():
            words = np.frombuffer(tile["words"], np.int32).tolist()
            rows += [(tile["place"], p, tile["at"] + low, tile["at"] + high) for p, low, high in tile_fragments(words, tile["before"], tile["size"])]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "period", "low", "high"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """``place, runs``: fragments of one period that touch are one run."""
    ordered = Window.partitionBy("place", "period").orderBy("low")
    before = F.max("high").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("low") <= before, 0).otherwise(1)
    length = F.col("high") - F.col("low") + F.col("period")
    return (
        fragments.select("*", fresh.alias("fresh"))
        .select("*", F.sum("fresh").over(ordered).alias("run"))
        .groupBy("place", "period", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select("place", F.col("low").alias("start"), "period", length.alias("length"))
        .where((F.col("length") >= LEAST_PERIODS * F.col("period")) & (F.col("length") >= LEAST_WORDS))
        .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
        .select("place", F.expr("transform(runs, r -> struct(r.start, r.length, r.period))").alias("runs"))
    )


def periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``runs`` (start, length and period, in words from 0) and ``collapsed``.

    A run is a stretch of words with smallest period ``period``, at least four periods and six
    words long, that cannot be made longer. Runs are sorted by start, then period. The collapsed text
    has single spaces and one period left of each run. Words are split at ASCII white space and
    compared exactly. Null and empty texts have no runs and collapse to empty ones; repeated rows are
    searched each on their own; an empty table gives an empty table.
    """
    whole = docs.select(F.struct("*").alias("row"))
    columns = StructType([*whole.schema, *StructType.fromDDL("tiles array<struct<size: bigint, at: bigint, before: bigint, words: binary>>, collapsed string")])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, text_column)

    scanned = whole.mapInArrow(scan, columns)
    # The few texts with tiles are stored with a number of their own, which ties runs to them.
    tiled = stored(scanned.where(F.col("tiles").isNotNull()).select(F.monotonically_increasing_id().alias("place"), "*"), "tiles")
    fragments = (
        tiled.select("place", F.explode("tiles").alias("tile")).select("place", "tile.*")
        .repartition("place", "size", "at")
        .mapInArrow(_fragments, "place long, period long, low long, high long")
    )
    found = tiled.select("place", "row").join(_stitched(fragments), "place", "left")
    none = F.array().cast(RUNS)
    found = found.select("row", F.coalesce("runs", none).alias("runs"))
    return scanned.where(F.col("tiles").isNull()).select("row", none.alias("runs"), "collapsed").unionByName(
        found.select("row", "runs", _collapsed(F.col("row")[text_column], "runs").alias("collapsed")))


@F.pandas_udf(StringType())
def _collapsed(text: pd.Series, runs: pd.Series) -> pd.Series:
    """The text's words, joined by single spaces, with one period left of each run."""
    out = []
    for whole, found in zip(text, runs):
        words = (whole or "").encode().split()
        if len(found):
            keep = np.ones(len(words), bool)
            for run in found:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.nonzero(keep)[0]]
        out.append(b" ".join(words).decode())
    return pd.Series(out)


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, its most often repeated one, and digests of all runs and of the collapsed text.

    Of the runs with the greatest ratio of length to period, the first and shortest-period one is named.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    best = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1 WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 ELSE int(sign(a.period - b.period)) END)""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select("row", "runs", "collapsed", F.try_element_at(best, F.lit(1)).alias("best")).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
