"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-level BPE tokenizer first cuts text into words, then merges bytes inside each word. The cutting
rule is compiled to a small deterministic transducer over character classes. Its transitions mark
where words begin, and every word that a transition closes emits the number of tokens its merges
leave, remembered per word.

Texts are joined to one stream and cut into chunks of equal length. All chunks advance together, from
every state they could start in, which gives each a map from start state to end state. Composing the
maps by a parallel prefix scan yields the true start state of each chunk, so a single very long text
is handled like many short ones.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.session import ship_package

CHUNK = 512
STREAM_CHARS = 1 << 18
REMEMBERED_WORDS = 500_000

#: Character classes. The letters that can follow an apostrophe in a contraction have their own.
LETTER, DIGIT, OTHER, SPACE, BLANK, QUOTE, END, *_ = range(7)
UNKNOWN = 255
TAILS = {c: 7 + i for i, c in enumerate("stmdrvle")}
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: States: what the current word looks like so far.
FRESH, WORD, NUMBER, SIGNS, SPACED, BLANKS, QUOTED, AFTER_R, AFTER_V, AFTER_L = range(10)
#: Marks of a transition: a word begins at this character, or at the one before.
HERE, BEFORE = 1, 2


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, UNKNOWN for those that Python's Unicode tables don't assign."""
    kind = {"L": LETTER, "N": DIGIT, "Cn": UNKNOWN}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.array([kind.get(c, kind.get(c[0], OTHER)) for c in categories], np.uint8)
    table[WHITE_SPACE] = BLANK
    table[0x20], table[ord("'")] = SPACE, QUOTE
    for c, n in TAILS.items():
        table[ord(c)] = n
    return table


@cache
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Tables [state, class] of the next state and of the marks."""
    classes = 7 + len(TAILS)
    letters = [LETTER, *TAILS.values()]
    opens = dict.fromkeys(letters, WORD) | {
        DIGIT: NUMBER, OTHER: SIGNS, SPACE: SPACED, BLANK: BLANKS, QUOTE: QUOTED, END: FRESH}
    to = np.array([[opens[c] for c in range(classes)]] * 10, np.uint8)
    marks = np.full(to.shape, HERE, np.uint8)

    def stay(state: int, over: list[int], then: int | None = None) -> None:
        to[state, over], marks[state, over] = state if then is None else then, 0

    stay(WORD, letters)
    stay(NUMBER, [DIGIT])
    stay(SIGNS, [OTHER, QUOTE])
    for state in (SPACED, BLANKS):
        stay(state, [SPACE], SPACED)
        stay(state, [BLANK], BLANKS)
    # the last space of a run belongs to the word after it; any other last blank is a word by itself
    joins = [*letters, DIGIT, OTHER, QUOTE]
    marks[SPACED, joins], marks[BLANKS, joins] = BEFORE, BEFORE | HERE
    to[SPACED, QUOTE] = SIGNS
    # an apostrophe opens a contraction or a run of signs
    stay(QUOTED, [OTHER, QUOTE], SIGNS)
    stay(QUOTED, [TAILS[c] for c in "stmd"], FRESH)
    for first, second, state in (("r", "e", AFTER_R), ("v", "e", AFTER_V), ("l", "l", AFTER_L)):
        stay(QUOTED, [TAILS[first]], state)
        to[state], marks[state] = to[WORD], marks[WORD] | BEFORE
        stay(state, [TAILS[second]], FRESH)
    return to, marks


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which words begin in a stream of character classes."""
    to, marks = transducer()
    chunks = -(-len(classes) // CHUNK)
    grid = np.full(chunks * CHUNK, END, np.uint8)
    grid[:len(classes)] = classes
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(len(to), dtype=np.uint8), (chunks, 1))
    for column in grid:
        maps = to[maps, column[:, None]]
    reach = 1  # after each pass a map covers twice as many chunks
    while reach < chunks:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    marked = np.empty_like(grid)
    for i, column in enumerate(grid):
        marked[i], state = marks[state, column], to[state, column]
    marked = marked.T.reshape(-1)[:len(classes)]
    starts = (marked & HERE) > 0
    starts[:-1] |= (marked[1:] & BEFORE) > 0
    return np.flatnonzero(starts)


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a ``tokenizers`` JSON file would."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens: dict[str, int] = {}
        self.classes = character_classes().copy()

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Character classes of a stream. The tokenizer may know newer characters than Python does, so it is asked."""
        found = self.classes[codes]
        for code in np.unique(codes[found == UNKNOWN]).tolist():
            joins = {kind: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"{c}{chr(code)}{c}")) == 1
                     for kind, c in ((LETTER, "x"), (DIGIT, "1"), (OTHER, "!"))}
            self.classes[code] = next((kind for kind, joined in joins.items() if joined), BLANK)
            found[codes == code] = self.classes[code]
        return found

    def _emitted(self, words: list[str]) -> np.ndarray:
        if new := list({w for w in words if w not in self.tokens}):
            if len(self.tokens) > REMEMBERED_WORDS:
                self.tokens, new = {}, list(set(words))
            for at in range(0, len(new), 5000):
                found = self.tokenizer.encode_batch_fast(part := new[at:at + 5000], add_special_tokens=False)
                self.tokens.update((w, len(e.ids)) for w, e in zip(part, found))
        return np.fromiter(map(self.tokens.__getitem__, words), np.int64, len(words))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Special strings inside a text count as one token and end a word."""
        counts = np.zeros(len(texts), np.int64)
        pieces, owner = [], []
        for i, text in enumerate(texts):
            parts = [text]
            for s in self.special:
                if s in text:
                    parts = [p for part in parts for p in part.split(s)]
            counts[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        for first, last in _streams(pieces):
            stream = "\n".join(pieces[first:last]) + "\n"
            ends = np.cumsum([len(p) + 1 for p in pieces[first:last]]) - 1
            classes = self._classify(np.frombuffer(stream.encode("utf-32-le"), np.uint32))
            classes[ends] = END
            starts = word_starts(classes)
            words = [stream[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(stream)])]
            emitted = self._emitted(words)
            emitted[classes[starts] == END] = 0
            piece = np.searchsorted(ends, starts)
            np.add.at(counts, np.array(owner[first:last])[piece], emitted)
        return counts


def _streams(pieces: list[str]):
    """Ranges of pieces to join, each of about STREAM_CHARS characters or a single longer piece."""
    first, held = 0, 0
    for i, piece in enumerate(pieces):
        if held and held + len(piece) > STREAM_CHARS:
            yield first, i
            first, held = i, 0
        held += len(piece) + 1
    if held:
        yield first, len(pieces)


@lru_cache(maxsize=1)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)  # one for each Python worker, over all its tasks


def token_count(spec: str, text: str = "text") -> Column:
    """Number of tokens of a text column; ``spec`` is the content of a tokenizer's JSON file."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(spec)
        parts = [counter.count([t or "" for t in texts[i:i + 256].to_pylist()]) for i in range(0, len(texts), 256)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(F.col(text))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the driver. No begin or
    end tokens are added and nothing is cut. A null or empty text has no tokens. Repeated rows and
    null ids are counted one by one, an empty table gives no rows, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(os.path.expanduser(tokenizer), encoding="utf-8") as f:
        spec = f.read()
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(spec).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
