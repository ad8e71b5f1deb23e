"""Licence scan, quality rules and line dedup against plain Python on small invented texts."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martforge.llm.licences import PHRASES, SENTENCES, TEXTS as WHOLE, scan_licences
from martforge.llm.line_dedup import drop_repeated_lines, keep_bitmaps, with_bitmaps, kept_lines
from martforge.llm.quality import measured, quality_filter

TEXTS = [
    None, "", " \n\t", "CC BY cc-by; all rights reserved. ALL RIGHTS", "É general  PUBLIC license\nx", "cc bye rights reserved all",
    "Licensed under the Apache License, (the) Version 2.0", "a b c a b c a b c d", "one # two ## three\none # two ## three\n\none # two ## three",
    "the same long line of words\nüber short", "The same long line of words \nother", "x\nthe same long line of words", "w " * 3000,
]


def table(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash", 1), (None, "cc by", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, row int").coalesce(2)


def test_phrases_are_found_at_every_place(spark):
    found = defaultdict(list)
    for r in scan_licences(table(spark), PHRASES | SENTENCES).collect():
        found[r.id].append((r.n_words, sorted((s.template, p) for s in r.spans for p in s.exact), {s.label for s in r.spans}))
    assert len(found[3]) == 2 and found[3][0] == found[3][1]
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = sorted((p, at) for p in PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split())
        assert found[i][0][:2] == (len(words), places)
    assert found[6][0][2] == {"apache-2.0"}  # found in spite of an added word
    assert scan_licences(table(spark).limit(0), PHRASES).count() == 0


def test_quality_measures(spark):
    for r in measured(table(spark).where("doc_id IS NOT NULL")).collect():
        text = TEXTS[r.row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_quality_filter_keeps_whole_rows(spark):
    prose = " ".join(f"the word{i} of text{i}" for i in range(40))
    docs = spark.createDataFrame([(1, prose, 5), (2, "short", 6), (3, None, 7), (4, prose.replace(" ", " ### "), 8)], "doc_id long, text string, n_words long")
    assert [tuple(r) for r in quality_filter(docs).collect()] == [(1, prose, 5)]


def test_recurring_lines_stay_in_the_last_document(spark):
    docs = table(spark)
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs.where("doc_id IS NOT NULL")).collect()}
    assert kept[9] == "über short" and kept[10] == "other" and kept[11] == TEXTS[11]
    assert all(kept[i] == TEXTS[i] for i in range(9))
    assert keep_bitmaps(docs.limit(0)).count() == 0


def test_a_line_that_fills_many_partitions(spark):
    rows = [(i, "a line that stands in every document\nown line number %d here" % i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = with_bitmaps(docs, keep_bitmaps(docs)).select("row.doc_id", "text", "bitmap").collect()
    lines = {r.doc_id: kept_lines(r.text, r.bitmap)[1] for r in out}
    assert all(len(lines[i]) == (2 if i == 2999 else 1) for i in range(3000))


def test_whole_licence_texts_are_found_despite_edits(spark):
    text = next(iter(WHOLE)).split()
    edited = [*text[:30], "really", *text[30:90], *text[92:120], "altered", *text[121:]]
    # A made-up legal text that shares words and turns of phrase.
    unrelated = ("the tenant shall be liable for any claim damages or other liability arising from the use of the premises and "
                 "the above notice shall be included in all copies of the contract whether in an action of contract or otherwise ") * 4
    docs = spark.createDataFrame([(1, "Copyright 2020. " + " ".join(edited).upper()), (2, unrelated), (3, " ".join(text[:60]))], "doc_id long, text string")
    found = {r.id: {s.label: s for s in r.spans} for r in scan_licences(docs, WHOLE).collect()}
    assert set(found[1]) == {"mit"} and found[1]["mit"].coverage > 0.9 and abs(found[1]["mit"].start - 2) <= 3
    assert found[2] == found[3] == {}
