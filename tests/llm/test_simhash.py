"""Near duplicates by fingerprint, against comparing all pairs."""

import random

import numpy as np
import xxhash

from martforge.llm.simhash import drop_near_duplicates, fingerprint, link_prints, near_duplicates
from martforge.operators.components import connected_components


def groups(prints, radius=2):
    """Smallest index reachable over pairs within the radius."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "Ä one TWO\tthree  four one TWO three"
    words = text.replace("TWO", "two").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text.encode()) & (2**64 - 1) == expected
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_links_in_large_and_small_groups_equal_all_pairs():
    draw = random.Random(5)
    prints = set()
    for size in (1, 2, 3, 70, 200):
        centre = draw.getrandbits(64)
        while size:
            near = centre
            for _ in range(draw.randrange(4)):
                near ^= 1 << draw.randrange(12)
            size -= 1
            prints.add(near)
    prints = sorted(prints)
    a, b = link_prints(np.array(prints, np.uint64), np.ones(len(prints), int), 2)
    at = {p: i for i, p in enumerate(prints)}
    found = {int(x): int(y) for x, y in zip(a, b)}
    expected = groups(prints)
    assert len({found[p] for p in prints}) == len(set(expected))
    assert all(expected[at[p]] == expected[at[found[p]]] for p in prints)


def test_documents_are_grouped_as_by_all_pairs(spark):
    draw = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    rows = []
    for i in range(12):
        base = [draw.choice(words) for _ in range(900)]
        for j in range(8):
            copy = list(base)
            for _ in range(j // 2):
                copy[draw.randrange(len(copy))] = "edit"
            rows.append((len(rows) + 100, " ".join(copy), "x"))
    rows += [(5, None, "x"), (6, "", "x"), (6, "", "x"), (None, " \n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    named = [r for r in found if r.id is not None]
    roots = groups([r.fingerprint for r in named])
    for root in set(roots):
        members = [r for r, own in zip(named, roots) if own == root]
        assert {r.component for r in members} == {min(r.id for r in members)}
    kept = drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({r.component for r in named})
    assert sum(r.doc_id is None for r in kept) == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(1000, 1100)}
