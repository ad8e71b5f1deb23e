"""Scores equal a plain Katz model whose probabilities add up to one."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martforge.llm import language_model
from martforge.llm.language_model import TRUSTED, score_documents


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    vocabulary = [f"w{int(draw.paretovariate(0.7))}" for _ in range(300)]
    rows = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randrange(1, 60)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "never Seen\twords"), (203, "never Seen\twords"), (None, "w1 w2")]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def tokens_of(docs):
    return {r.doc_id: ["<s>", *(r.text or "").lower().split(), "</s>"] for r in docs.collect()}


def discounted(counts):
    """Occurrences of each n-gram that are kept."""
    n = Counter(counts.values())
    kept = {g: c - 0.5 for g, c in counts.items()}
    if all(n[r] for r in range(1, TRUSTED + 2)):
        common = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
        for g, c in counts.items():
            if c <= TRUSTED and common < 1:
                share = ((c + 1) * n[c + 1] / (c * n[c]) - common) / (1 - common)
                if 0 < share < 1:
                    kept[g] = c * share
    return kept


def plain_katz(documents):
    """Probability of a word after another one, from lists of tokens."""
    words = Counter(w for d in documents for w in d[1:])
    pairs = Counter(p for d in documents for p in zip(d, d[1:]))
    p1 = {w: k / sum(words.values()) for w, k in discounted(words).items()}
    unknown = 1 - sum(p1.values())
    totals = Counter(w for d in documents for w in d[:-1])
    after = defaultdict(dict)
    for (a, b), k in discounted(pairs).items():
        after[a][b] = k / totals[a]
    weight = {a: (1 - sum(seen.values())) / (1 - sum(p1[b] for b in seen)) for a, seen in after.items()}
    for a, seen in after.items():
        rest = unknown + sum(p for w, p in p1.items() if w not in seen)
        assert weight[a] > 0 and math.isclose(sum(seen.values()) + weight[a] * rest, 1)
    return lambda a, b: after[a][b] if b in after.get(a, ()) else weight.get(a, 1) * p1.get(b, unknown)


@pytest.mark.parametrize("held_out", [None, 2])
def test_scores_equal_a_plain_model(docs, held_out):
    held = F.coalesce(F.col("doc_id") % 5 == held_out, F.lit(False)) if held_out else F.lit(False)
    tokens = tokens_of(docs)
    p = plain_katz([t for i, t in tokens.items() if held_out is None or i is None or i % 5 != held_out])
    found = score_documents(docs, ~held).collect()
    assert len(found) == len(tokens)
    for r in found:
        t = tokens[r.id]
        assert math.isclose(r.score, sum(math.log10(p(a, b)) for a, b in zip(t, t[1:])), rel_tol=1e-9), r


def test_plain_counts(docs):
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    found = score_documents(docs, ~held).collect()
    tokens = {i: t[1:] for i, t in tokens_of(docs).items()}
    counts = Counter(t for i, words in tokens.items() if i is None or i % 5 != 2 for t in words)
    total, size = sum(counts.values()), len(counts)
    assert len(found) == len(tokens)
    for r in found:
        words = tokens[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words))


def test_long_documents_go_on_in_the_next_block():
    pa = pytest.importorskip("pyarrow")
    words = [b"a", b"b", b"c"] * (language_model.BLOCK_TOKENS // 2)
    batch = pa.RecordBatch.from_pydict({"row": [7], "id": [None], "trained": [True], "text": [b" ".join(words)]})
    blocks = [language_model._Opened(b.to_pylist()[0]) for b in language_model._blocks([batch])]
    assert len(blocks) > 1
    assert sum(len(b.word) for b in blocks) == len(words) + 1
    # One start, every word and one end are counted.
    assert sum(b.word_counts.sum() for b in blocks) == len(words) + 2
    for earlier, later in zip(blocks, blocks[1:]):
        assert earlier.words[earlier.word[-1]] == later.words[later.before[0]]


def test_empty_table_and_no_training(docs):
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
    untrained = score_documents(docs, F.lit(False)).collect()
    assert len(untrained) == docs.count() and all(r.n_known == 0 and r.train_tokens == 0 for r in untrained)
