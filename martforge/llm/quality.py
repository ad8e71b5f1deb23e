"""Text quality rules: a table of thresholds compiled into one projection.

All measures of a document are computed from its own row with built-in functions; nothing is
shuffled and no user function runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table

WHITE = r"[\x20\x09-\x0D]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "on", "as", "are", "be", "this",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "ein", "eine", "auf", "für", "nicht", "des",
    "le", "la", "les", "et", "un", "une", "du", "que", "est", "pour", "dans", "en", "sur", "de",
    "el", "los", "las", "y", "por", "con", "del", "se", "su", "para", "una",
]

#: Limits that any usable text keeps: measure, smallest and largest allowed value (None: no limit).
BASE_RULES = [
    ("n_words", 50, None),
    ("repeated_word_percent", None, 50),
]

#: Further limits, for running prose.
PROSE_RULES = [
    ("chars_per_word", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("repeated_line_share", None, 0.5),
    ("stop_word_share", 0.02, None),
]


#: For a text of n words, the low bits that hold a position; a window's hash fills the rest.
PLACE = "(shiftleft(1L, length(bin(size(words)))) - 1)"

#: Sorted numbers, one per three-word window: its hash above, its position below. Equal windows
#: are neighbours; their words are compared too, as hashes may agree by chance.
KEYED = f"sort_array(transform(windows, (w, i) -> (~{PLACE} & xxhash64(w.words, w.second, w.third)) | i))"
SAME = f"""(~{PLACE} & (x ^ get(keyed, i + {{0}}))) = 0
    AND get(windows, int(x & {PLACE})) = get(windows, int(get(keyed, i + {{0}}) & {PLACE}))"""
REPEATED = f"sort_array(transform(filter(keyed, (x, i) -> ({SAME.format(-1)}) OR ({SAME.format(1)})), x -> x & {PLACE}))"
#: Windows overlap, so each adds only the words that lie before the next one.
COVERED = "aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (n, x) -> n + x)"


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with its text's measures beside it.

    A null text has no words; shares of nothing are 0. Rows are independent, so repeated rows and
    null ids need no care, and columns of any name are kept inside ``row``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
        .select("row", text.alias("text"), F.array_remove(F.split(text, WHITE + "+"), "").alias("words"))
        .withColumn("second", F.slice("words", F.lit(2), F.size("words")))
        .withColumn("third", F.slice("words", F.lit(3), F.size("words")))
        .withColumn("windows", F.slice(F.arrays_zip("words", "second", "third"), F.lit(1), F.size("third")))
        .withColumn("keyed", F.expr(KEYED))
        .withColumn("places", F.expr(REPEATED))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        # Generated, not projected: a filter on a measure must not be moved into the steps above, where it would repeat them.
        .select("row", F.inline(F.array(F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.octet_length("text") - F.octet_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(COVERED).alias("n_repeat_words"),
            F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        ))))
        .withColumns({
            "chars_per_word": _share("word_chars", "n_words"),
            "symbols_per_word": _share("n_symbols", "n_words"),
            "repeated_word_percent": _share("n_repeat_words", "n_words") * 100,
            "repeated_line_share": _share("n_dup_lines", "n_lines"),
            "stop_word_share": _share("n_stop_words", "n_words"),
        })
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def keeps(rules: list[tuple]) -> Column:
    """The table of thresholds as one condition."""
    limits = [F.col(name) >= low for name, low, _ in rules if low is not None]
    limits += [F.col(name) <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, limits, F.lit(True))


def quality_filter(docs: DataFrame, rules: list[tuple] = BASE_RULES + PROSE_RULES, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text keeps every rule."""
    return measured(docs, text_column).where(keeps(rules)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdicts."""
    return (
        measured(read_table(spark, data_dir, "documents").select("doc_id", "text"))
        .withColumns({"base_failed": ~keeps(BASE_RULES), "kept": keeps(BASE_RULES + PROSE_RULES)})
        .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )
