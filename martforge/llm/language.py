"""Language identification: known words first, then ever shorter character n-grams.

Known words score by their frequency in each language. A word that training never met scores by
its four-letter parts; if none of those is known, by its three-letter parts, and so on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from martforge.llm.common import fold, read_table, stored

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Letters of the longest parts of words.
LONGEST = 4
#: Scores of unknown words that are remembered before the memory is cleared.
REMEMBERED = 200_000
#: Words and parts rarer than one in this many of their language's are not in the model.
RAREST = 1_000_000
#: Counts that a task collects before it passes them on.
COLLECTED = 300_000
#: Hashes of ids are taken modulo this number to draw a sample.
DRAWS = 1 << 40


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def _summed(counted: Iterable[tuple[tuple, int]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of ``names`` and ``n``, with equal keys that come close together summed up."""
    counts: Counter = Counter()

    def batch() -> pa.RecordBatch:
        columns = [*zip(*counts), counts.values()] if counts else [()] * (len(names) + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * len(names) + [pa.int64()])], [*names, "n"])

    for key, n in counted:
        counts[key] += n
        if len(counts) >= COLLECTED:
            yield batch()
            counts.clear()
    yield batch()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = ((lang, text.as_py()) for batch in batches for lang, text in zip(batch["lang"].to_pylist(), batch["text"]))
    return _summed((((lang, word), n) for lang, text in texts for word, n in Counter(words_of(text)).items()), ["lang", "word"])


def _count_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts are told apart by length, so that ``<a`` and a word's own two letters never mix."""
    words = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))))
    return _summed((((lang, str(size), part), n) for lang, word, n in words for size in range(1, LONGEST + 1) for part in _parts(word, size)),
                   ["lang", "size", "part"])


def _common(counts: DataFrame, group: list[str]) -> list[tuple]:
    """Rows of ``counts`` that make up at least one in :data:`RAREST` of their group: a bounded number."""
    totals = F.broadcast(counts.groupBy(*group).agg(F.sum("n").alias("total")))  # a few rows for each language
    return sorted(map(tuple, counts.join(totals, group).where(F.col("n") * RAREST >= F.col("total")).select(*counts.columns).collect()))


class LanguageModel:
    """Log frequencies per language of words and of character n-grams of up to :data:`LONGEST` letters."""

    def __init__(self, word_counts: list[tuple[str, str, int]], part_counts: list[tuple[str, str, str, int]]):
        self.langs = sorted({lang for lang, *_ in part_counts})
        column = {lang: i for i, lang in enumerate(self.langs)}
        words: dict[str, np.ndarray] = {}
        parts: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST)]
        for lang, word, n in word_counts:
            words.setdefault(word, np.zeros(len(column)))[column[lang]] += n
        for lang, size, part, n in part_counts:
            parts[int(size) - 1].setdefault(part, np.zeros(len(column)))[column[lang]] += n
        self.words = _logs(words)
        self.parts = [_logs(table) for table in parts]

    def scorer(self) -> WordScores:
        return WordScores(self)


def _parts(word: str, size: int) -> list[str]:
    """Letter runs of one length; longer ones see where the word begins and ends."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _logs(table: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers, and add-one-half smoothed log frequencies per language."""
    if not table:
        return {}, np.zeros((0, 0), np.float32)
    counts = np.stack(list(table.values()))
    logs = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * len(counts)))
    return {key: i for i, key in enumerate(table)}, logs.astype(np.float32)


class WordScores(dict):
    """Row number of each word's scores; unknown words are scored when first met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.clear()
        rows, self.scores = self.model.words
        self.update(rows)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row >= len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((max(1024, row), self.scores.shape[1]), np.float32)])
        for size in range(len(self.model.parts), 0, -1):
            rows, logs = self.model.parts[size - 1]
            known = [rows[p] for p in _parts(word, size) if p in rows]
            if known:
                self.scores[row] = logs[known].mean(0)
                break
        else:
            self.scores[row] = 0
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        words = words_of(text)
        if not words or not self.model.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self) > len(self.model.words[0]) + REMEMBERED:
            self.reset()
        rows = [self[w] for w in words]
        total = self.scores[rows].sum(0, dtype=np.float64)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.model.langs[best], float(chances[best] / chances.sum())


class Likeness(dict):
    """How usual a word's three-letter parts are in one language: their mean log frequency."""

    def __init__(self, model: LanguageModel, lang: str):
        self.rows, logs = model.parts[2]
        self.logs = logs[:, model.langs.index(lang)].tolist()
        self.rarest = min(self.logs)

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        parts = _parts(word, 3)
        self[word] = value = sum(self.logs[self.rows[p]] if p in self.rows else self.rarest for p in parts) / len(parts)
        return value

    def of(self, text: str) -> float:
        """The mean over all words, so long texts get no higher or lower values than short ones."""
        words = words_of(text)
        return sum(map(self.__getitem__, words)) / max(1, len(words))


def labelled_texts(docs: DataFrame, max_docs: int | None = None, lang_column: str = "lang", text_column: str = "text",
                   id_column: str = "doc_id") -> DataFrame:
    """``lang, text`` of all documents that have both.

    With ``max_docs``, about that many of each language, or all if it has fewer, spread evenly by a hash of their id.
    """
    labelled = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    large = labelled.groupBy(lang_column).count().where(F.col("count") > max_docs).collect() if max_docs else []
    if large:
        limits = F.create_map(*[x for lang, n in large for x in (F.lit(lang), F.lit(DRAWS * max_docs // n).cast("long"))])
        limit = F.coalesce(F.try_element_at(limits, F.col(lang_column)), F.lit(DRAWS))
        labelled = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(DRAWS)) < limit)
    return labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))


def train(docs: DataFrame, max_docs: int | None = None, lang_column: str = "lang", text_column: str = "text",
          id_column: str = "doc_id") -> LanguageModel:
    """Learn from all labelled documents, or from about ``max_docs`` of each language if given.

    Every word is counted, and its letters teach the character n-grams. Words that make up less than a
    millionth of their language are then known by these alone, which keeps the model's size apart from the
    corpus's. Without any labelled row the model knows no language.
    """
    counts = stored(
        labelled_texts(docs, max_docs, lang_column, text_column, id_column)
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n")), "word-counts")
    parts = stored(counts.mapInArrow(_count_parts, "lang string, size string, part string, n long")
                   .groupBy("lang", "size", "part").agg(F.sum("n").alias("n")), "part-counts")
    return LanguageModel(_common(counts, ["lang"]), _common(parts, ["lang", "size"]))


def likeness_limits(docs: DataFrame, model: LanguageModel, margin: float = 1.2, least_docs: int = 20,
                    **columns: str) -> dict[str, float]:
    """The likeness below which a text is in none of the learned languages, for each of them.

    It lies ``margin`` below the median of all of the language's labelled documents: the parts of such a
    text are over three times rarer. Languages with fewer than ``least_docs`` documents say too
    little about what is usual and get no limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def likeness(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        usual = {lang: Likeness(shared.value, lang) for lang in shared.value.langs}
        for langs, texts in batches:
            yield pd.Series([usual[x].of(t) if x in usual and words_of(t) else None for x, t in zip(langs, texts)], dtype="float64")

    found = labelled_texts(docs, **columns).select("lang", likeness("lang", "text").alias("likeness"))
    medians = found.groupBy("lang").agg(F.count("likeness").alias("n"), F.percentile_approx("likeness", 0.5).alias("median"))
    return {r.lang: r.median - margin for r in medians.where(F.col("n") >= least_docs).collect()}


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", limits: dict[str, float] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``lang_pred`` and ``score``.

    ``score`` is the predicted language's probability among those learned. Texts that are null or
    have no letters are ``und`` with score 0, and so are those less like their language than its
    limit, if ``limits`` are given (see :func:`likeness_limits`). Only the text is looked at, row by row, so repeated
    rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = shared.value.scorer()
        usual = {lang: Likeness(shared.value, lang) for lang in limits or {}}
        for batch in texts:
            found = [scores.predict(t) for t in batch]
            if limits:
                found = [(UNKNOWN, 0.0) if x in usual and usual[x].of(t) < limits[x] else (x, score) for t, (x, score) in zip(batch, found)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Marked so that a filter on the prediction does not run it a second time.
    answer = F.pandas_udf(predict, StructType().add("lang_pred", StringType()).add("score", DoubleType())).asNondeterministic()
    return docs.select(F.struct("*").alias("row"), answer(F.col(text_column)).alias("answer")).select("row", "answer.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model).select("row.doc_id", "row.held_out", "lang_pred", "score")
