"""Sampled SentencePiece segmentations, and their lossless decoding.

A word can be cut into vocabulary pieces in many ways. All of them form a lattice from its first
character to its last. A forward pass adds up the weights of all ways to reach each character;
a backward pass then draws one way, piece by piece, in proportion to its weight. The draws depend
only on the row's key and the place in the text, so any rerun gives the same pieces.

Each distinct word of a batch gets one lattice; all lattices are filled, and all draws made, together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table

#: Stands for a space at the start of a piece.
SPACE = "▁"
#: Words whose pieces are drawn together.
TOGETHER = 500_000
#: Shares of a way are whole multiples of two to the power of minus this, so that draws are exact.
SHARE_BITS = 32


class Vocabulary:
    """Pieces with weights, and single bytes for characters that no piece holds."""

    def __init__(self, model_file: str, temperature: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.bytes_of.append(piece.replace(SPACE, " ").encode())
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)) and SPACE not in piece[1:]:
                # Merge-based models rank their pieces; a piece of rank r weighs like the r-th word of a language.
                self.pieces[piece] = (i, (2 - model.get_score(i)) ** (-1 / temperature))
        self.spelled = pa.array(self.bytes_of, pa.large_binary())
        self.rare = (len(self.bytes_of) + 2.0) ** (-1 / temperature)
        self._grow_trie()

    def _grow_trie(self) -> None:
        """A trie of all pieces: sorted ``steps`` (state and next character) lead to the states ``leads``."""
        steps: dict[int, int] = {}
        ends = {}
        for text, found in self.pieces.items():
            state = 0
            for character in text:
                state = steps.setdefault(state << 21 | ord(character), len(steps) + 1)
            ends[state] = found
        self.steps = np.array(sorted(steps), np.int64)
        self.leads = np.array([steps[s] for s in self.steps.tolist()], np.int64)
        # The piece that ends in each state, or -1, and the logarithm of its weight.
        self.piece_at = np.array([ends.get(s, (-1, 1.0))[0] for s in range(len(steps) + 1)], np.int64)
        self.weight_at = np.log([ends.get(s, (-1, 1.0))[1] for s in range(len(steps) + 1)])


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str, temperature: float = 1.0) -> Vocabulary:
    return Vocabulary(model_file, temperature)


class Lattices:
    """The lattices of distinct words.

    There is one node for each character, the space before a word included: it holds the ways to
    end there, and stands for the text up to it. Nodes are numbered by their place in the word, so
    the forward pass fills one place of all words at a time.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        last = np.cumsum(lengths) - 1
        place = np.arange(len(codes)) - np.repeat(last - lengths + 1, lengths)
        # Small numbers sort faster.
        order = np.argsort(place.astype(np.min_scalar_type(lengths.max())), kind="stable")
        node = np.empty_like(order)
        node[order] = np.arange(len(order))
        #: Node of each word's last character.
        self.last = node[last]

        start, end, piece, weight = self._ways(vocabulary, codes, place)
        by_node = np.argsort(node[end], kind="stable")
        end, self.ids, weight = node[end[by_node]], piece[by_node], weight[by_node]
        #: Node before each way, or -1 where the word begins.
        self.starts = np.where(place[start] > 0, node[start - 1], -1)[by_node]

        first = np.concatenate([[0], np.cumsum(np.bincount(end))[:-1]])
        total = np.zeros(len(codes) + 1)  # the last entry, found at -1, stands for a word's beginning
        node_edges = np.concatenate([[0], np.cumsum(np.bincount(place))])
        way_edges = np.append(first, len(end))[node_edges]
        for a, b, c, d in zip(node_edges.tolist(), node_edges[1:].tolist(), way_edges.tolist(), way_edges[1:].tolist()):
            # Logarithms, as long words would underflow.
            parts, heads = total[self.starts[c:d]] + weight[c:d], first[a:b] - c
            highest = np.maximum.reduceat(parts, heads)
            total[a:b] = highest + np.log(np.add.reduceat(np.exp(parts - highest[end[c:d] - a]), heads))

        share = np.rint(np.exp(total[self.starts] + weight - total[end]) * 2**SHARE_BITS).astype(np.int64)
        up_to = np.cumsum(share)
        up_to = np.minimum(up_to - (up_to - share)[first][end], 2**SHARE_BITS)
        up_to[np.append(first[1:], len(end)) - 1] = 2**SHARE_BITS
        #: Cumulative share of each way among those of its node, and each node's first way.
        self.shares, self.first = up_to, first

    @staticmethod
    def _ways(vocabulary: Vocabulary, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """First character, last character, piece and weight of every piece found in the words."""
        # The mark for spaces, if a text holds it itself, begins no piece.
        start = np.flatnonzero((place == 0) | (codes != ord(SPACE)))
        end, state, found = start, np.zeros(len(start), np.int64), []
        while len(start):
            step = state << 21 | codes[end]
            at = np.minimum(np.searchsorted(vocabulary.steps, step), len(vocabulary.steps) - 1)
            alive = vocabulary.steps[at] == step
            start, end, state = start[alive], end[alive], vocabulary.leads[at[alive]]
            whole = vocabulary.piece_at[state] >= 0
            found.append((start[whole], end[whole], vocabulary.piece_at[state[whole]], vocabulary.weight_at[state[whole]]))
            inside = end + 1 < len(codes)
            inside[inside] = place[end[inside] + 1] > 0
            start, end, state = start[inside], end[inside] + 1, state[inside]
        # A character where no piece ends is spelled in bytes; those of more than one byte are spelled later.
        bare = np.ones(len(codes), bool)
        for _, ends, _, _ in found:
            bare[ends] = False
        bare = np.flatnonzero(bare)
        ids = np.where(codes[bare] < 128, np.array(vocabulary.byte_ids)[codes[bare] & 127], -codes[bare])
        found.append((bare, bare, ids, np.full(len(bare), np.log(vocabulary.rare))))
        # Long pieces come first, as they are drawn most.
        return tuple(map(np.concatenate, zip(*found[::-1])))


def _random(seeds: np.ndarray, step: int) -> np.ndarray:
    """Whole numbers of ``SHARE_BITS`` bits that depend on nothing but the seed and the step."""
    x = seeds + np.uint64(0x9E3779B97F4A7C15 * (step + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(64 - SHARE_BITS)).astype(np.int64)


def draw(vocabulary: Vocabulary, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in order, and the number of pieces of each; a negative id is a character."""
    # In order, words with common beginnings look up the same parts of the vocabulary.
    numbers = {w: i for i, w in enumerate(sorted(set(words)))}
    number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lattices = Lattices(vocabulary, list(numbers))
    node, active, steps, counts = lattices.last[number], np.arange(len(words)), [], np.zeros(len(words), np.int64)
    while len(active):
        way, drawn = lattices.first[node], _random(seeds[active], len(steps))
        behind = np.flatnonzero(lattices.shares[way] <= drawn)
        while len(behind):
            way[behind] += 1
            behind = behind[lattices.shares[way[behind]] <= drawn[behind]]
        steps.append((active, lattices.ids[way]))
        counts[active] += 1
        node = lattices.starts[way]
        active, node = active[node >= 0], node[node >= 0]
    # The last piece was drawn first.
    ends, out = counts.cumsum(), np.empty(counts.sum(), np.int64)
    for step, (at, pieces) in enumerate(steps):
        out[ends[at] - 1 - step] = pieces
    return out, counts


def encode(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """Piece ids for each text; ``keys`` seed the draws."""
    words, owners = [], []
    for text in texts:
        parts = text.split(" ")
        words += parts
        owners.append(len(parts))
    place = np.concatenate([np.arange(n, dtype=np.uint64) for n in owners]) if owners else np.zeros(0, np.uint64)
    seeds = np.repeat(keys.astype(np.int64).view(np.uint64), owners) * np.uint64(0xD1342543DE82EF95) + place * np.uint64(0x2545F4914F6CDD1D)
    ids, counts = [], []
    for start in range(0, len(words), TOGETHER):
        some, n = draw(vocabulary, words[start : start + TOGETHER], seeds[start : start + TOGETHER])
        ids.append(some)
        counts.append(n)
    ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.concatenate(counts).cumsum()])[np.concatenate([[0], np.cumsum(owners)])] if counts else [0]
    out = [ids[a:b] for a, b in zip(ends, ends[1:])]
    return [_spelled(vocabulary, x) if (x < 0).any() else x for x in out]


def _spelled(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    return np.array([y for x in ids.tolist() for y in ([x] if x >= 0 else [vocabulary.byte_ids[b] for b in chr(-x).encode()])], np.int64)


def decode(vocabulary: Vocabulary, ids: Iterable[int]) -> str:
    """The text that was encoded, to the byte."""
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids))[1:].decode()


def _texts(vocabulary: Vocabulary, pieces: pa.ListArray) -> list[memoryview]:
    """The encoded text of every row, in bytes."""
    _, ends, data = vocabulary.spelled.take(pieces.flatten()).buffers()
    rows = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())]).astype(np.int64)
    cuts = np.frombuffer(ends, np.int64)[rows].tolist() if len(pieces) else []
    # The first piece begins with a space that is not in the text.
    return [memoryview(data)[a + 1 : b] for a, b in zip(cuts, cuts[1:])]


def _encoded(batches: Iterable[pa.RecordBatch], model_file: str, temperature: float, digest: bool) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(model_file, temperature)
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = encode(vocabulary, texts, batch["key"].to_numpy())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            columns = {"id": batch["id"], "pieces": pieces}
            if digest:
                columns["decoded_crc32"] = pa.array(map(zlib.crc32, _texts(vocabulary, pieces)), pa.int64())
            yield pa.RecordBatch.from_pydict(columns)


def _decoded(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(model_file)
    for batch in batches:
        texts = pa.array((str(x, "utf-8") for x in _texts(vocabulary, batch["pieces"])), pa.string())
        yield pa.RecordBatch.from_arrays([batch["id"], texts], ["id", "text"])


def _model_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, seed: int = 0, temperature: float = 1.0, tokenizer_dir: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text", digest: bool = False) -> DataFrame:
    """``id, pieces``: one sampled segmentation per row, as vocabulary ids.

    A higher ``temperature`` makes rare cuts likelier. The row's id and ``seed`` fix the draws, so
    repeated rows get equal pieces; null ids share one key. A null text is encoded as an empty
    one: a single space piece. With ``digest``, the pieces are decoded again and ``decoded_crc32`` is
    the crc32 of that text, to compare with the source's. The vocabulary must exist on every worker.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(id_column).cast("long"), F.lit(seed)).alias("key"),
                         F.col(text_column).alias("text"))
    encoded = partial(_encoded, model_file=_model_file(tokenizer_dir), temperature=temperature, digest=digest)
    return source.mapInArrow(encoded, "id long, pieces array<int>" + ", decoded_crc32 long" * digest)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``id, text`` from the result of :func:`encode_documents`."""
    return encoded.mapInArrow(partial(_decoded, model_file=_model_file(tokenizer_dir)), "id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the digest of the text decoded from it."""
    return encode_documents(read_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("id", "doc_id")
