"""Language ID, packing, sampled pieces, top-k search and URL rules on small invented rows."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm.common import read_table
from martforge.llm.language import Likeness, document_languages, likeness_limits, train
from martforge.llm.packing import pack, pack_documents
from martforge.llm.pieces import decode, encode, document_pieces, encode_documents, load_vocabulary, decode_documents
from martforge.llm.topk import top_k
from martforge.llm.url_filter import RULES, judge_urls, public_suffixes, registered_domain

ODD_TEXTS = [None, "", " ", "  two  spaces ", "Straße\n\tπ ▁ marked ▁▁", "😀 <|endoftext|> <0x41>", "word " * 900, "x" * 3000]


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    held = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 100 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_rare_languages_are_learned_beside_common_ones(spark):
    # Made-up texts: one Spanish document among a thousand English ones.
    rows = [(i, f"the house of the {'abcdefghij'[i % 10] * 3}", "en") for i in range(1000)] + [(1000, "la casa", "es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs, max_docs=50)
    assert model.langs == ["en", "es"] and {"the", "la", "casa"} <= set(model.words[0])


def test_all_labelled_documents_are_learned(spark):
    # Made-up texts: 3,000 documents of one language, each with a word of its own.
    letters = "abcdefghij"
    own = ["".join(letters[int(d)] for d in f"{i:04}") for i in range(3000)]
    docs = spark.createDataFrame([(i, f"the house {w}", "en") for i, w in enumerate(own)], "doc_id long, text string, lang string")
    model = train(docs)
    assert set(model.words[0]) == {"the", "house", *own}
    usual = Likeness(model, "en")
    median = float(np.median([usual.of(f"the house {w}") for w in own]))
    assert abs(likeness_limits(docs, model, margin=0)["en"] - median) < 1e-3


def test_every_word_of_the_sample_is_learned(spark):
    # Made-up words, each in one document only.
    rows = [(i, " ".join(f"{x}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for x in map(chr, range(97, 123))), "en") for i in range(100)]
    rows += [(100 + i, " ".join("".join(chr(1072 + int(d)) for d in f"{i:02}{j:03}") for j in range(700)), "ru") for i in range(100)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.words[0]) == 26 * 100 + 700 * 100


def test_pieces_of_packed_documents(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")], "doc_id long, text string").coalesce(1)
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    sequences = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted((r for r in rows if r.id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_balances_cost_and_leaves_little_room():
    lengths = [700, 30, 500, 2500, 90, 400, 350, 1, 1024, 600]
    pieces = pack(lengths, 1024, 1 / 1024)
    used = Counter()
    for _, _, length, sequence, _ in pieces:
        used[sequence] += length
    assert sum(used.values()) == sum(lengths) and len(used) == -(-sum(lengths) // 1024)


def test_sampled_pieces_decode_to_the_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string")
    encoded = encode_documents(docs)
    by_id = defaultdict(set)
    for r in encoded.collect():
        by_id[r.id].add(tuple(r.pieces))
    assert all(len(v) == 1 for v in by_id.values())  # the key alone fixes the draws
    assert {r.id: r.text for r in decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_every_document_is_decoded_to_its_text(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = {r.doc_id: zlib.crc32((r.text or "").encode()) for r in read_table(spark, folder, "documents").collect()}
    assert {r.doc_id: r.decoded_crc32 for r in document_pieces(spark, folder).collect()} == want


def test_pieces_are_drawn_by_their_weight():
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ways, word = Counter(), "▁the"

    def walk(at, weight, cut):
        if at == len(word):
            ways[cut] += weight
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in vocabulary.pieces:
                piece, w = vocabulary.pieces[word[at:end]]
                walk(end, weight * w, (*cut, piece))

    walk(0, 1.0, ())
    drawn = Counter(tuple(x.tolist()) for x in encode(vocabulary, ["the"] * 20_000, np.arange(20_000)))
    for cut, weight in ways.items():
        assert drawn[cut] / 20_000 == pytest.approx(weight / sum(ways.values()), abs=0.015)
    assert decode(vocabulary, next(iter(drawn))) == "the"


def test_top_k_equals_scoring_everything(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=6).round(1).tolist()) for i in range(300)]
    vectors += [(i, [1.0] + [0.0] * 5) for i in range(300, 700)]  # many equal scores
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 4), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [1.0] * 6), (905, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    found = defaultdict(list)
    for r in sorted(top_k(df, df.where("vec_id % 50 = 0"), enough=8).collect()):
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in scores]
    assert set(found) == set(range(0, 700, 50))
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x", "http://www.Example.com/en/1", "https://m.example.com/en/", "http://a.net/es/?q", "http://a.com", "no scheme", None, "x://b.org#f", "http://notexample.com/en/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(i, f"http://{'bad' if i % 2 else 'good'}.org/{i}") for i in range(100, 300)]
    outcomes = spark.createDataFrame([(i, i % 2) for i in range(100, 280)] + [(101, None)], "id long, bad int")
    out = {r.id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, RULES).collect()}
    assert [out[i].rule for i in range(9)] == ["com/", "www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None, "com/"]
    assert (out[1].host, out[1].path, out[3].path, out[5].host, out[6].path) == ("www.example.com", "/en/1", "/es/", "", "")
    assert {out[i].verdict for i in range(101, 300, 2)} == {"block"} and {out[i].verdict for i in range(100, 300, 2)} == {"allow"}
    assert judge_urls(spark.createDataFrame(pages, "page_id long, url string").limit(0), outcomes, RULES).count() == 0


def test_hosts_under_suffixes_of_several_labels_have_their_own_domain(spark):
    names = {"a.shop.co.uk": "shop.co.uk", "shop.com.au:8080": "shop.com.au", "co.uk": "co.uk", "x.y.example.com.": "example.com", "localhost": "localhost",
             "": "", "a.b.any.ck": "b.any.ck", "a.www.ck": "www.ck", "a.b.unlisted": "b.unlisted"}
    assert {h: registered_domain(h, public_suffixes())[0] for h in names} == names
    # Made-up sites: one has only bad pages, on many hosts, and forty others only good ones.
    pages = [(i, f"http://h{i % 40}.{'bad' if i % 2 else f'good{i % 80}'}.co.uk/{i}") for i in range(800)]
    new = [(900, "http://new.bad.co.uk/"), (901, "http://new.good2.co.uk/")]
    outcomes = spark.createDataFrame([(i, i % 2) for i, _ in pages], "id long, bad int")
    out = {r.id: r.verdict for r in judge_urls(spark.createDataFrame(pages + new, "page_id long, url string"), outcomes, RULES).collect()}
    assert (out[900], out[901]) == ("block", "allow")


def test_large_vectors_take_part(spark):
    # Scaled components far above 32 bits; the product of the two largest is just below 2**63.
    vectors = {1: [1e7, 0.0], 2: [1.1e7, 3.0], 3: [-1e7, 1.0], 4: [0.5, 0.25], 5: [1e12, -1e12], 50: [1.0, 1.0]}
    frame = spark.createDataFrame([(i, v) for i, v in vectors.items() if i != 5], "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    found = defaultdict(list)
    for r in top_k(frame, frame, k=3).sort("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in (1, 2, 3, 4, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in (1, 2, 3, 4, 50) if c != q)
        assert found[q] == [(c, -s) for s, c in scores[:3]]
    huge = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_k(huge, huge).count()
