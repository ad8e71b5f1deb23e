"""Repeated passages equal those found by looking up every window."""

import hashlib
import random

import pytest

from martforge.llm import passages
from martforge.llm.passages import document_passage_digests, repeated_passages, without_repeats


def plain_kept(rows, window):
    """Per row, the words outside windows that also start in a document with a smaller id."""
    first = {}
    split = [(i if i is not None else float("-inf"), (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for k in range(window)}
        out.append([w for at, w in enumerate(words) if at not in gone])
    return out


def made_up_rows(window):
    """Texts pasted together from fresh words, passages shared by many, loops and near copies."""
    draw = random.Random(window)
    fresh = lambda n: [draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(n)]
    shared = [fresh(draw.randrange(window - 2, 3 * window)) for _ in range(6)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(draw.randrange(4)):
            words += fresh(draw.randrange(window)) + draw.choice(shared)
        if words and draw.random() < 0.3:
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(500, rows[3][1]), (500, rows[3][1]), (None, rows[5][1]), (None, rows[5][1]), (501, None), (502, ""), (503, "x " * 400), (504, "x\t" * 300)]
    return rows


@pytest.mark.parametrize(("window", "crowded"), [(50, 4096), (50, 3), (12, 4096), (9, 5)])
def test_repeats_equal_a_plain_search(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "SHARD_WINDOWS", 2000)
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(i, t, at) for at, (i, t) in enumerate(rows)], "doc_id long, text string, at long").repartition(4)
    found = {r.at: r for r in repeated_passages(docs, window=window).select("row.*", "repeats").collect()}
    expected = plain_kept(rows, window)
    assert len(found) == len(rows)
    assert sum(len(t.split()) for _, t in rows if t) > 1.2 * sum(map(len, expected))
    for at, kept in enumerate(expected):
        n, words = without_repeats(found[at].text, found[at].repeats)
        assert (n, words) == (len((rows[at][1] or "").split()), kept), at


def test_digests_of_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = sorted((i, len((t or "").encode().split()), hashlib.sha256(b" ".join(kept)).hexdigest())
                      for (i, t), kept in zip(rows, plain_kept(rows, 50)))
    assert sorted((r.doc_id, r.n_words, r.kept_sha256) for r in document_passage_digests(spark, folder).collect()) == expected


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, "a b", "y", 2)], "id long, text string, row string, marks long")
    assert repeated_passages(docs.limit(0), id_column="id").count() == 0
    assert [len(r.repeats) for r in repeated_passages(docs, id_column="id").collect()] == [0, 0]
