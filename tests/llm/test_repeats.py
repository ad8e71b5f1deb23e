"""Periodic runs equal those that a search of every start and period finds."""

import hashlib
import random

from pyspark.sql import functions as F

from martforge.llm.repeats import document_runs, periodic_runs


def plain_runs(words):
    """Every maximal stretch of at least four periods and six words, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words over tiny vocabularies, and loops of many periods and places."""
    draw, texts = random.Random(7), []
    for _ in range(250):
        letters = "ab" if draw.random() < 0.4 else "abcdefgh"
        words = [draw.choice(letters) for _ in range(draw.randrange(60))]
        if draw.random() < 0.7:
            loop = [draw.choice(letters) for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 21]))]
            words += (loop * 12)[: draw.randrange(1, 9 * len(loop))] + [draw.choice(letters) for _ in range(draw.randrange(5))]
        texts.append(" ".join(words))
    return texts + [" ".join("xyz"[i % 3] for i in range(5000)), "la " * 3000, None, "", " \t\n", "a  a\ta\na\x0ba a"]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    rows = periodic_runs(docs).select("row.id", "runs", "collapsed").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.id] or "").split()
        expected = plain_runs(words)
        assert [tuple(x) for x in r.runs] == expected, texts[r.id]
        assert r.collapsed == plain_collapsed(words, expected)


def test_digests(spark):
    texts = made_up_texts()
    for r in document_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words)
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(plain_collapsed(words, runs).encode()).hexdigest()
        start, length, period = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else (None,) * 3
        assert (r.start, r.length, r.period) == (start, length, period)
        assert r.exponent_milli == (1000 * length // period if runs else None)


def test_repeated_rows_null_ids_and_clashing_names(spark):
    rows = [(None, "go " * 9, 1, "x"), (None, "go " * 9, 1, "x"), (3, "no loop", 2, None)]
    docs = spark.createDataFrame(rows, "row long, text string, runs long, tiles string")
    found = periodic_runs(docs).select("row.*", F.size("runs").alias("n")).collect()
    assert sorted(r.n for r in found) == [0, 1, 1]
    assert periodic_runs(docs.limit(0)).count() == 0
