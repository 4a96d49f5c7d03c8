"""Pack documents into fixed-length sequences along a space-filling curve.

A document's token ids, hashed to a sparse vector, are projected to a few dimensions by fixed random
signs. The cell it falls in has a place on a Hilbert curve, and documents that lie close on the curve
use similar words. The token stream in curve order is cut every ``length`` tokens: neighbours share a
sequence, and only the very last one needs padding.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import running_totals, stored

LENGTH = 2048
#: Written after each document's own ids.
END_ID = 1
DIMENSIONS, BITS = 4, 8
REMEMBERED_WORDS = 1_000_000
#: An apostrophe may belong to the letters around it.
CLOSING_SIGNS = string.punctuation.replace("'", "")
_HASHED = 1 << 12


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates of ``bits`` bits.

    From the highest bit down, each level of the curve is its parent's shape mirrored or with two
    axes swapped; undoing that for all levels leaves a Gray code, whose bits are then interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> bit & 1
    return key


def _signs() -> np.ndarray:
    return np.random.default_rng(20).choice(np.array([-1.0, 1.0]), size=(_HASHED, DIMENSIONS))


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Curve place of each document, given its token ids."""
    signs, places = _signs(), np.zeros((len(documents), DIMENSIONS))
    for i, ids in enumerate(documents):
        weight = np.sqrt(np.bincount((ids * np.uint32(2654435761)) >> np.uint32(20), minlength=_HASHED))
        places[i] = weight @ signs / max(np.sqrt((weight * weight).sum()), 1)
    cells = ((np.tanh(places / 2) + 1) / 2 * (1 << BITS)).astype(np.int64)
    return hilbert_key(np.minimum(cells, (1 << BITS) - 1), BITS)


class WordTokens:
    """Token ids of texts as the tokenizer gives them, remembered per word.

    The tokenizer must lower-case texts and never merge across spaces, nor letters with the signs
    behind them, as one whose words carry an end mark does. Then the ids of a text are those of its
    words in turn, and a word's closing signs are spelt apart from it.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer, self.unnormalised = Tokenizer.from_str(spec), Tokenizer.from_str(spec)
        self.unnormalised.normalizer = None  # does nothing to lower-case ASCII words
        self.bar, = self.tokenizer.encode("|", add_special_tokens=False).ids
        self.ids: dict[str, bytes] = {}

    def _spell(self, words: list[str]) -> None:
        """Remember the ids of words, many to a call with bars between them."""
        barred = [w for w in words if "|" in w]
        for at in range(0, len(barred), 5000):
            found = self.tokenizer.encode_batch_fast(part := barred[at:at + 5000], add_special_tokens=False)
            self.ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))
        for ascii_only, tokenizer in ((True, self.unnormalised), (False, self.tokenizer)):
            plain = [w for w in words if w.isascii() == ascii_only and "|" not in w]
            for at in range(0, len(plain), 1000):
                line = " | ".join(part := plain[at:at + 1000]) + " |"
                found, = tokenizer.encode_batch_fast([line.lower() if ascii_only else line], add_special_tokens=False)
                ids = np.array(found.ids, np.uint32)
                raw, start = ids.tobytes(), 0
                for word, end in zip(part, np.flatnonzero(ids == self.bar).tolist(), strict=True):
                    self.ids[word] = raw[4 * start:4 * end]
                    start = end + 1

    def _learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        whole, closed = set(), []
        for word in words.difference(self.ids):
            stem = word.rstrip(CLOSING_SIGNS)
            if stem != word and stem.lower()[-1:].isalpha() and "<|" not in word:  # which may open a special string
                closed.append((word, stem, word[len(stem):]))
                whole.update(closed[-1][1:])
            else:
                whole.add(word)
        self._spell(list(whole.difference(self.ids)))
        self.ids.update((word, self.ids[stem] + self.ids[signs]) for word, stem, signs in closed)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        # a final sigma is no special case to the tokenizer, its special strings are not lower-cased, and a
        # dotted capital I takes its accents before it is
        texts = [(t if "<|" in t or "\u0130" in t else t.replace("\u03a3", "\u03c3").lower()).replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*texts))
        return [b"".join(map(self.ids.__getitem__, words)) for words in texts]


@lru_cache(maxsize=1)
def _word_tokens(spec: str) -> WordTokens:
    return WordTokens(spec)  # one for each Python worker, over all its tasks


def _tokenised(spec: str):
    end = array("I", [END_ID]).tobytes()

    def run(batches):
        tokens = _word_tokens(spec)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = [i + end for i in tokens.encode([t or "" for t in batch.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("segment"), pa.array(curve_keys([np.frombuffer(i, np.uint32) for i in ids])),
                     pa.array((len(i) // 4 for i in ids), pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "segment", "curve", "doc_tokens", "ids"])

    return run


def _cut(length: int):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for row, (ahead, n, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ahead", "doc_tokens", "ids")))):
                    edges = [ahead, *range((ahead // length + 1) * length, ahead + n, length), ahead + n]
                    rows += [(row, a - ahead, b - a, a // length, a % length, ids[4 * (a - ahead):4 * (b - ahead)])
                             for a, b in zip(edges, edges[1:])]
                row, start, size, sequence, offset, pieces = zip(*rows)
                of = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [of.column("doc_id"), pa.array(start), pa.array(size), of.column("doc_tokens"), pa.array(sequence),
                     pa.array(offset), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return run


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = LENGTH, segment: Column | None = None) -> DataFrame:
    """Cut the documents' tokens, in curve order, into sequences of ``length``.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.
    ``start`` is the piece's place in its document, ``offset`` its place in the sequence, and ``ids``
    its token ids as little-endian unsigned 32-bit integers. Every document ends with one end id, so
    a null or empty text is a single token. ``tokenizer`` is the path of a ``tokenizers`` JSON file
    on the driver. Documents of equal content lie next to each other; repeated rows and null ids
    are packed one by one. An empty table gives no rows, and other columns are ignored.

    With a ``segment``, documents are packed in the order of its values as text, and the curve orders
    only those of one segment. So an order that an earlier step chose stays in force.
    """
    with open(os.path.expanduser(tokenizer), encoding="utf-8") as f:
        spec = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokenised = stored(
        docs.select("doc_id", "text", (F.lit("") if segment is None else segment.cast("string")).alias("segment"))
        .mapInArrow(_tokenised(spec), f"doc_id {kind}, segment string, curve long, doc_tokens long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "token-ids",
    )
    # only the keys are sorted; the ids move once, to meet their places
    ahead = running_totals(
        tokenised.select(F.col("row").alias("of"), "segment", "curve", F.xxhash64("doc_id").alias("tie"), "doc_tokens"),
        ["segment", "curve", "tie", "of"], {"ahead": F.col("doc_tokens")},
    ).select("of", "ahead")
    return tokenised.join(ahead, F.col("row") == F.col("of")).select("doc_id", "ahead", "doc_tokens", "ids").mapInArrow(
        _cut(length), f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
