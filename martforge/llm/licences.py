"""Licence scan by diagonal voting.

Licence phrases and sentences are cut into overlapping word pairs. Every word pair of every
document is joined with them by hash; a match at document position p and template position t
votes for the diagonal p - t, where the template would start. Votes of one diagonal, or of
neighbouring ones when words were added or lost, make a span, which counts if it covers enough
of the template's pairs. Only built-in DataFrame functions run, and only votes are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.common import read_table

#: Characters between words, for text in lower case: ASCII without letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that name a licence, each with its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Sentences that licences are known by; they count even if a few words differ.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work has been dedicated to the public domain": "public-domain",
}

#: Whole licence texts, in lower case and without punctuation.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the software the software is "
    "provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
    "holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
    "is and the author disclaims all warranties with regard to this software including all implied warranties of "
    "merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential "
    "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
    "negligence or other tortious action arising out of or in connection with the use or performance of this software": "isc",
}


def _template_pairs(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """One row per word pair of every template; as small as the templates are."""
    rows = []
    for template, label in templates.items():
        words = template.split()
        if len(words) < 2:
            raise ValueError(f"a template needs two words: {template!r}")
        for at, (first, second) in enumerate(zip(words, words[1:])):
            rows.append(F.struct(F.lit(template).alias("template"), F.lit(label).alias("label"), F.lit(len(words)).alias("length"),
                                 F.lit(at).alias("at"), F.lit(first).alias("first"), F.lit(second).alias("second")))
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("pair", F.xxhash64("first", "second"))


def scan_licences(docs: DataFrame, templates: dict[str, str], min_coverage: float = 0.8, max_shift: int = 2,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``id, n_words, spans`` per row of ``docs``.

    A span holds ``template, label, start`` (a word position, from 0), ``coverage`` (the share of
    the template's word pairs found) and ``exact`` (all starts at which the template stands word
    for word). Neighbouring diagonals up to ``max_shift`` apart are merged; spans that cover less
    than ``min_coverage`` are left out. A null or empty text has no words and no spans. Repeated
    rows and null ids are scanned like any other row.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text_column, F.lit(""))), BETWEEN_WORDS), "")
    pairs = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words.alias("first"))
        .withColumn("second", F.slice("first", F.lit(2), F.size("first")))
        .select("row", "id", F.posexplode_outer(F.arrays_zip("first", "second")).alias("place", "word"))
        .select("row", "id", "place", F.col("word.first").alias("w1"), F.col("word.second").alias("w2"))
    )
    known = F.broadcast(_template_pairs(docs.sparkSession, templates))
    # Which of the template's pairs a diagonal holds: a bit each, in as many numbers as the longest template needs.
    parts = [f"found_{k}" for k in range(max((len(t.split()) - 2) // 64 + 1 for t in templates))]
    bit = F.expr("shiftleft(1L, at % 64)")
    covered = reduce(lambda a, b: a + b, [F.bit_count(x) for x in parts])
    same = (F.xxhash64("w1", "w2") == F.col("pair")) & (F.col("w1") == F.col("first")) & (F.col("w2") == F.col("second"))
    diagonals = (
        pairs.join(known, same, "left")
        .groupBy("row", "id", "template", "label", "length", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.max("place").alias("last_place"), *[F.bit_or(F.when(F.expr("at div 64") == k, bit).otherwise(F.lit(0))).alias(x) for k, x in enumerate(parts)])
    )

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    full = covered == F.col("length") - 1
    spans = (
        diagonals.withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(along) > max_shift).cast("int"))
        .withColumn("run", F.sum(F.coalesce("apart", F.lit(0))).over(along))
        .groupBy("row", "id", "template", "label", "length", "run")
        .agg(F.max("last_place").alias("last_place"), F.min("diagonal").alias("start"), *[F.bit_or(x).alias(x) for x in parts],
             F.array_sort(F.collect_set(F.when(full, F.col("diagonal")))).alias("exact"))
        .withColumn("coverage", covered / (F.col("length") - 1))
    )
    span = F.struct("template", "label", "start", "coverage", "exact")
    return spans.groupBy("row", "id").agg(
        F.coalesce(F.max("last_place") + 1, F.lit(0)).cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("coverage") >= min_coverage, span)).alias("spans"),
    ).drop("row")


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where the short licence phrases stand, and every licence found."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"), PHRASES | SENTENCES | TEXTS)
    phrases = F.filter("spans", lambda s: s.template.isin(*PHRASES) & (F.size(s.exact) > 0))
    return (
        scanned.withColumn("phrases", phrases)
        .withColumn("places", F.flatten(F.transform("phrases", lambda s: s.exact)))
        .select(
            F.col("id").alias("doc_id"),
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places").cast("long").alias("first_word"),
            F.array_max("places").cast("long").alias("last_word"),
            _labels(F.col("phrases")).alias("base_labels"),
            _labels(F.col("spans")).alias("labels"),
            F.coalesce(F.array_max(F.transform("spans", lambda s: s.coverage)), F.lit(0.0)).alias("score"),
        )
    )
