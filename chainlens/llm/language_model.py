"""Score texts with a trigram model of words that backs off to single words and their spelling.

A token's probability follows the two words before it, by interpolated absolute discounting: what the
discounts set free goes to the shorter context. Without context it is the word's discounted share of the
training tokens plus its part of the free mass, which follows the spelling: byte n-grams of the distinct
training words, smoothed in the same way.

Both models are tries that keep every n-gram. N-grams of full length cross the network once, packed by key
range. Each range is counted and sorted by a task, which gives its part of all levels, and tasks join these
parts into flat files in the shared checkpoint folder. The files hold the last
symbols, the counts, and Elias-Fano coded pointers to the children. Scoring tasks map them into memory, so
neither the driver nor a task has to hold a model.

Without context, all words less likely than one part in (training tokens + distinct words + 1), such as
random keys, are one type that has this share, so a single odd string can't outweigh the rest of a text.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm.common import batch_rows, shuffle_partitions, stored
from chainlens.session import scratch_path

#: Words in an n-gram of words, and bytes in one of spellings.
WORDS, BYTES = 3, 6
DISCOUNT = 0.6
#: The token that ends a text, spelled with a byte that no word contains.
END = b"\n"
#: Symbols around the bytes of a word: before it, after it, and to fill up its last n-grams.
WORD_START, WORD_END, WORD_PAD = 256, 257, 258
REMEMBERED_WORDS = 1_000_000
_BLOCK = 1 << 20  # pointers in one Elias-Fano sequence
_RANGE = 1 << 21  # n-grams that a task sorts at a time


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(largest / length) bits per value."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values & ((1 << self.shift) - 1)).astype(np.uint64)
        bits = (low[:, None] >> np.arange(self.shift, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        self.low = np.packbits(bits.reshape(-1), bitorder="little")
        upper = np.zeros((top >> self.shift) + n + 1, np.uint8)
        upper[(values >> self.shift) + np.arange(n)] = 1
        self.upper = np.packbits(upper, bitorder="little")
        groups = self.upper[:len(self.upper) // 8 * 8].reshape(-1, 8)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(groups).sum(axis=1))]).astype(np.int64)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        group = np.searchsorted(self.ones, i, side="right") - 1  # eight bytes that hold the i-th one, or its end
        left, place = i - self.ones[group], group * 8
        for _ in range(7):
            held = np.bitwise_count(self.upper[np.minimum(place, len(self.upper) - 1)])
            go = left >= held
            left, place = left - np.where(go, held, 0), place + go
        byte = self.upper[np.minimum(place, len(self.upper) - 1)].astype(np.int64)
        at = place * 8 + _SELECT[byte, np.minimum(left, 7)]
        low = np.zeros(len(i), np.int64)
        for b in range(self.shift):
            bit = i * self.shift + b
            low |= (self.low[bit >> 3].astype(np.int64) >> (bit & 7) & 1) << b
        return (at - i << self.shift) | low

    def decoded(self) -> np.ndarray:
        """The whole sequence."""
        at = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        n = len(at)
        low = np.unpackbits(self.low, count=n * self.shift, bitorder="little").reshape(n, self.shift)
        return (at - np.arange(n) << self.shift) | low @ (1 << np.arange(self.shift))

    def save(self, path: str) -> None:
        for name in ("low", "upper", "ones"):
            np.save(f"{path}-{name}.npy", getattr(self, name))
        np.save(f"{path}-shift.npy", self.shift)

    @classmethod
    def mapped(cls, path: str) -> EliasFano:
        """A saved sequence, of which only the parts that are read come into memory."""
        self = cls.__new__(cls)
        for name in ("low", "upper", "ones"):
            setattr(self, name, np.load(f"{path}-{name}.npy", mmap_mode="r"))
        self.shift = int(np.load(f"{path}-shift.npy"))
        return self


_SELECT = np.array([([b for b in range(8) if x >> b & 1] + [0] * 8)[:8] for x in range(256)])


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for files to map, which needs a checkpoint folder that is mounted on all machines."""
    url = urlparse(scratch_path(spark, purpose))
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's files can't be mapped from {url.scheme}://; set spark.checkpoint.dir to a mounted folder")
    os.makedirs(url.path)
    return url.path


class FlatFile:
    """An array in a shared file, whose places any task can fill."""

    def __init__(self, path: str, size: int, largest: int | float):
        self.path, self.size = path, size
        self.dtype = np.dtype(float) if isinstance(largest, float) else np.min_scalar_type(largest)
        with open(path, "wb") as f:
            f.truncate(max(size, 1) * self.dtype.itemsize)

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("path", "size", "dtype")}

    @cached_property
    def values(self) -> np.ndarray:
        return np.memmap(self.path, self.dtype, "r")[:self.size].view(np.ndarray)


class CountFile:
    """Counts in a shared file. Few exceed a byte; the rest of those stands in a sparse second file."""

    def __init__(self, path: str, size: int, largest: int):
        self.low, self.high = FlatFile(f"{path}-low", size, 255), FlatFile(f"{path}-high", size, largest >> 8)

    def write(self, begin: int, counts: np.ndarray) -> None:
        if len(counts):
            np.memmap(self.low.path, self.low.dtype, "r+")[begin:begin + len(counts)] = counts & 255
            large = np.flatnonzero(counts > 255)
            np.memmap(self.high.path, self.high.dtype, "r+")[begin + large] = counts[large] >> 8

    def __getitem__(self, places) -> np.ndarray:
        return self.high.values[places].astype(np.int64) << 8 | self.low.values[places]

    @property
    def values(self) -> np.ndarray:
        return self[:]


def _bytes_for(largest: int) -> int:
    return max(1, -(-int(largest).bit_length() // 8))


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest bytes of each number, one row per number."""
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpacked(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, :rows.shape[1]] = rows
    return out.view("<i8").ravel()


def _distinct(grams: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams, one per column, and the sums of their counts."""
    key, bits = grams[0], int(grams[0].max(initial=0)).bit_length()
    for symbol in grams[1:]:
        more = int(symbol.max(initial=0)).bit_length()
        if bits + more > 63:
            key = np.unique(key, return_inverse=True)[1]
            bits = len(key).bit_length()
        key, bits = key << more | symbol, bits + more
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return grams[:, order[starts]], np.add.reduceat(seen[order], starts) if len(key) else seen


def _place(grams: np.ndarray, border: tuple[int, ...]) -> int:
    """How many of the sorted n-grams come before a border."""
    low, high = 0, grams.shape[1]
    for symbols, at in zip(grams, border):
        low, high = low + np.searchsorted(symbols[low:high], [at, at + 1])
    return int(low)


class Level:
    """All n-grams of one length, sorted: last symbol, count, and the place of the first child."""

    def __init__(self, folder: str, size: int, symbol: int, most: int, once: int, twice: int, below: int):
        """Empty files for ``size`` n-grams, of which so many occur once and twice; the next level has ``below``."""
        self.size, self.folder, self.below, self.block = size, folder, below, _BLOCK
        self.discount = (once + 1) / (once + 2 * twice + 2)
        os.makedirs(folder)
        self.last, self.count = FlatFile(f"{folder}/last", size, symbol), CountFile(f"{folder}/count", size, most)
        self.child = FlatFile(f"{folder}/child", size, below) if below else None

    def encode(self, block: int) -> None:
        """Write one block of the pointers to children in their coded form."""
        values = self.child.values[block * self.block:(block + 1) * self.block + 1].astype(np.int64)
        if len(values) <= self.block:
            values = np.append(values, self.below)
        np.save(f"{self.folder}/{block}-first.npy", values[0])
        EliasFano(values - values[0]).save(f"{self.folder}/{block}")

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block) if self.below else 0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("pointers", "plain")}

    @cached_property
    def pointers(self) -> list[tuple[int, EliasFano]]:
        return [(int(np.load(f"{self.folder}/{b}-first.npy")), EliasFano.mapped(f"{self.folder}/{b}")) for b in range(self.blocks)]

    @cached_property
    def plain(self) -> np.ndarray:
        """All pointers of a level that has a single block."""
        return np.append(self.pointers[0][0] + self.pointers[0][1].decoded(), 0)

    def children(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child of each node and the end of its children; node -1 has none."""
        if self.blocks == 1:
            return np.where(node < 0, 0, self.plain[node]), np.where(node < 0, 0, self.plain[node + 1])
        first, end = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        asked = np.flatnonzero(node >= 0)
        nodes, which = np.unique(node[asked], return_inverse=True)
        borders = np.searchsorted(nodes, np.arange(self.blocks + 1) * self.block)
        begins, ends = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for b in np.flatnonzero(np.diff(borders)):
            start, pointers = self.pointers[b]
            at = nodes[borders[b]:borders[b + 1]] - b * self.block
            found = start + pointers[at]
            after = np.append(found[1:], 0)  # the next node's children begin where these end
            gap = np.flatnonzero(np.append(at[1:] != at[:-1] + 1, True))
            after[gap] = start + pointers[at[gap] + 1]
            begins[borders[b]:borders[b + 1]], ends[borders[b]:borders[b + 1]] = found, after
        first[asked], end[asked] = begins[which], ends[which]
        return first, end

    def find(self, symbol: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of each symbol between two places, or -1."""
        out = np.full(len(symbol), -1)
        asked = np.flatnonzero(first < end)
        low, high, symbol, last = first[asked], end[asked], symbol[asked], self.last.values
        while len(asked):  # the place lies from low to high - 1, if anywhere
            single = high - low == 1
            if single.any():
                hit = single & (last[low] == symbol)
                out[asked[hit]] = low[hit]
                asked, low, high, symbol = (x[~single] for x in (asked, low, high, symbol))
            middle = low + high >> 1
            right = last[middle] <= symbol
            low, high = np.where(right, middle, low), np.where(right, high, middle)
        return out


class Trie:
    """Every n-gram of up to ``order`` symbols with its count."""

    def __init__(self, source: DataFrame, order: int, purpose: str, read: Callable | None = None):
        """``read`` turns the Arrow batches of ``source`` into arrays with an n-gram in each column.

        Without it, ``source`` has a row for each use of an n-gram of full length: ``g0, g1, ...``.
        """
        spark, self.folder, self.order = source.sparkSession, shared_folder(source.sparkSession, purpose), order
        self.read = read or (lambda batches: (np.array([b.column(f"g{i}").to_numpy() for i in range(order)]) for b in batches))
        ranges = self._sorted_ranges(source)
        self.levels = self._joined(ranges)
        self.seats = FlatFile(f"{self.folder}/seats", 1 + max((r["facts"][0][1] for r in ranges), default=-1), self.levels[0].size)
        levels, folder, seats = self.levels, self.folder, self.seats

        def fill(batches):
            for batch in batches:
                for i in batch.column("id").to_pylist():
                    for n, level in enumerate(levels):
                        begin, skip, inner = ranges[i]["begin"], ranges[i]["joined"], f"{folder}/{ranges[i]['part']}-{n}"
                        last, seen = (np.load(f"{inner}-{c}.npy")[skip[n]:].astype(np.int64) for c in ("last", "seen"))
                        here = slice(begin[n], begin[n] + len(last))
                        level.count.write(begin[n], seen)
                        if len(last):
                            np.memmap(level.last.path, level.last.dtype, "r+")[here] = last
                        if level.child and len(last):
                            child = np.load(f"{inner}-child.npy")[skip[n]:].astype(np.int64)
                            np.memmap(level.child.path, level.child.dtype, "r+")[here] = child + begin[n + 1] - skip[n + 1]
                        if not n:
                            np.memmap(seats.path, seats.dtype, "r+")[last] = begin[0] + 1 + np.arange(len(last))
                        for c in ("last", "seen", "child")[:3 if level.child else 2]:
                            os.remove(f"{inner}-{c}.npy")
            yield from ()

        def encode(batches):
            for batch in batches:
                for i in batch.column("id").to_pylist():
                    levels[jobs[i][0]].encode(jobs[i][1])
            yield from ()

        jobs = [(n, b) for n, level in enumerate(levels) for b in range(level.blocks)]
        for work, size in ((fill, len(ranges)), (encode, len(jobs))):
            spark.range(0, size, 1, max(1, min(size, 1000))).mapInArrow(work, "done int").collect()
            if work is fill:
                self._add_shared(ranges)
        for level in levels:
            if level.child:
                os.remove(level.child.path)

    def _sorted_ranges(self, source: DataFrame) -> list[dict]:
        """Cut the n-grams into key ranges of similar size, and write the levels of each range to files of its own."""
        order, read, folder = self.order, self.read, self.folder

        def some(batches):
            for grams in read(batches):
                step = max(1, grams.shape[1] // 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([grams[:, ::step].astype(np.int64).tobytes()]), pa.array([grams.shape[1]])], ["grams", "n"])

        found = source.mapInArrow(some, "grams binary, n long").collect()
        sample = np.concatenate([np.frombuffer(r.grams, np.int64).reshape(order, -1) for r in found] or [np.zeros((order, 0), np.int64)], axis=1)
        parts = 1 + sum(r.n for r in found) // _RANGE
        sample = sample[:, np.lexsort(sample[::-1])]
        borders = [tuple(sample[:, i * sample.shape[1] // parts].tolist()) for i in range(1, parts)]

        names = [*(f"g{i}" for i in range(order)), "seen"]

        def pieces(batches):
            def cut():
                grams, seen = _distinct(np.concatenate(held, axis=1), np.ones(size, np.int64))
                places = [0, *(_place(grams, b) for b in borders), grams.shape[1]]
                # byte by byte, since the first bytes of sorted numbers compress well
                columns = [_packed(c, _bytes_for(c.max())).T for c in (*grams, seen)]
                rows = [(r, b - a, *(c[:, a:b].tobytes() for c in columns)) for r, (a, b) in enumerate(zip(places, places[1:])) if a < b]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "n", *names])

            held, size = [], 0
            for grams in read(batches):
                held.append(grams)
                size += grams.shape[1]
                if size >= _RANGE:
                    yield cut()
                    held, size = [], 0
            if size:
                yield cut()

        def close(part, held):
            grams, seen = _distinct(np.concatenate([g for g, _ in held], axis=1), np.concatenate([s for _, s in held]))
            new, starts, facts = np.zeros(len(seen), bool), [], []
            new[0] = True
            for symbols in grams:
                new[1:] |= symbols[1:] != symbols[:-1]
                starts.append(np.flatnonzero(new))
            for n, at in enumerate(starts):
                sums = np.add.reduceat(seen, at)
                columns = {"last": grams[n][at], "seen": sums}
                if n + 1 < order:
                    columns["child"] = np.searchsorted(starts[n + 1], at)
                for c, values in columns.items():
                    np.save(f"{folder}/{part}-{n}-{c}.npy", values.astype(np.min_scalar_type(int(values.max()))))
                facts.append([len(at), int(grams[n].max()), int(sums.max()), int((sums == 1).sum()), int((sums == 2).sum()), int(sums[0]), int(sums[-1])])
            return pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (part, grams[:, 0].tolist(), grams[:, -1].tolist(), facts)], ["part", "first", "last", "facts"])

        def build(batches):
            part, held = None, []
            for batch in batches:
                for r, n, *columns in batch_rows([batch]):
                    if r != part and held:
                        yield close(part, held)
                        held = []
                    part = r
                    *grams, seen = (_unpacked(np.frombuffer(c, np.uint8).reshape(-1, n).T) for c in columns)
                    held.append((np.array(grams), seen))
            if held:
                yield close(part, held)

        built = (
            source.mapInArrow(pieces, "part long, n long, " + ", ".join(f"{c} binary" for c in names))
            .repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(build, "part long, first array<long>, last array<long>, facts array<array<long>>"))
        return sorted((r.asDict() for r in built.collect()), key=lambda r: r["part"])

    def _joined(self, ranges: list[dict]) -> list[Level]:
        """The levels over all ranges. A short n-gram may begin in one range and go on in the next ones."""
        sums = []
        for r in ranges:
            r["joined"], r["begin"] = [0] * (self.order + 1), [0] * (self.order + 1)
        for n in range(self.order):
            size = symbol = most = held = 0
            times, before = Counter(), None
            for r in ranges:
                count, top, high, once, twice, first, last = r["facts"][n]
                times.update({1: once, 2: twice})
                joined = before is not None and before[:n + 1] == r["first"][:n + 1]
                if joined:
                    times.subtract([held, first])
                    held += first
                    times[held] += 1
                r["joined"][n], r["begin"][n] = int(joined), size
                size += count - joined
                most, symbol, before = max(most, high, held), max(symbol, top), r["last"]
                held = held if joined and count == 1 else last
            sums.append((size, symbol, most, times[1], times[2]))
        sizes = [s[0] for s in sums] + [0]
        return [Level(f"{self.folder}/{n + 1}", *facts, sizes[n + 1]) for n, facts in enumerate(sums)]

    def _add_shared(self, ranges: list[dict]) -> None:
        """Add what later ranges hold of an n-gram to its count."""
        for n, level in enumerate(self.levels):
            shared = [(r["begin"][n] - 1, r["facts"][n][5]) for r in ranges if r["joined"][n]]
            if shared:
                for place, more in shared:
                    level.count.write(place, level.count[place:place + 1] + more)

    def __getstate__(self):
        return {"levels": self.levels, "seats": self.seats}

    def shares(self, symbols: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Probability of each symbol after those before it; ``share`` is the one without context."""
        level = self.levels[0]
        node, seated = np.full(len(symbols), -1), symbols < self.seats.size
        node[seated] += self.seats.values[symbols[seated]].astype(np.int64)
        for deeper in self.levels[1:]:
            context = np.concatenate([[-1], node[:-1]])
            first, end = level.children(context)
            node = deeper.find(symbols, first, end)
            known, hit = np.flatnonzero(end > first), node >= 0
            seen = np.zeros(len(symbols))
            seen[hit] = deeper.count[node[hit]] - deeper.discount
            share = share.copy()
            share[known] = (seen[known] + deeper.discount * (end - first)[known] * share[known]) / level.count[context[known]]
            level = deeper
        return share


def _laid_out(flat: np.ndarray, lengths: np.ndarray, start: int, tail: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences in a row, each between a start symbol and a tail, and the places of the starts."""
    wide = lengths + 1 + len(tail)
    at = np.cumsum(wide) - wide
    out = np.empty(wide.sum(), np.int64)
    out[np.arange(len(flat)) + np.repeat(at + 1 - np.cumsum(lengths) + lengths, lengths)] = flat
    out[at] = start
    for i, symbol in enumerate(tail, 1):
        out[at + lengths + i] = symbol
    return out, at


def _grams(symbols: np.ndarray, order: int, pad: int) -> np.ndarray:
    """The n-grams that begin at each symbol but the pads, one per column."""
    begin = np.flatnonzero(symbols != pad)
    return np.array([symbols[begin + i] for i in range(order)])


def _bytes_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)


class SpellingModel:
    """Byte n-grams of the distinct ``word`` values of a table."""

    def __init__(self, words: DataFrame):
        def spelled(batches):
            for batch in batches:
                text, _ = _laid_out(*_bytes_of(batch.column("word").to_pylist()), WORD_START, [WORD_END] + [WORD_PAD] * (BYTES - 1))
                yield _grams(text, BYTES, WORD_PAD)

        self.trie = Trie(words.select("word"), BYTES, "spellings", spelled)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's spelling, its end included."""
        if not words:
            return np.zeros(0)
        top = self.trie.levels[0]
        seen = np.zeros(WORD_PAD)
        seen[top.last.values] = top.count.values
        seen[WORD_START] = 0  # comes before a word, never in it
        share = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * (seen > 0).sum() / 257) / seen.sum() if seen.any() else np.full(WORD_PAD, 1 / 257)
        text, at = _laid_out(*_bytes_of(words), WORD_START, [WORD_END])
        p = np.log10(self.trie.shares(text, share[text]))
        p[at] = 0
        return np.add.reduceat(p, at)


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]  # on bytes, both touch ASCII only


def _key(word: bytes) -> int:
    """Spark's xxhash64 of a word, without its sign: the order of unsigned numbers."""
    return xxhash.xxh64_intdigest(word, 42)


def _counted(batches):
    """Distinct words and how often training texts have them, a part of the texts at a time."""

    def close():
        words = [*learned, *others.difference(learned)]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64())], ["word", "learned"])

    learned, others = Counter(), set()
    for batch in batches:
        for text, held_out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
            (others if held_out else learned).update(_tokens(text.as_py()))
            if len(learned) + len(others) > REMEMBERED_WORDS:
                yield close()
                learned, others = Counter(), set()
    yield close()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows that aren't held out.

    Returns one row per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``. Tokens are the words between ASCII white space, A-Z as a-z, and one end.
    ``n_known`` counts those that occur in training, ``train_tokens`` all of training.
    ``base_score`` is an add-one unigram model. A null or empty text is its end alone. A null
    ``held_out`` means false. Repeated rows and null ids are scored one by one. An empty table gives
    no rows, other columns are ignored. The checkpoint folder must be mounted on all machines.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    # words are numbered by their hashes, whose first bits cut them into even bins
    key = F.xxhash64("word")
    counts = stored(
        rows.select("text", "held_out").mapInArrow(_counted, "word binary, learned long")
        .withColumn("bin", F.shiftrightunsigned(key, 52).cast("int")).repartition(shuffle_partitions(spark), "bin")
        .groupBy("bin", "word").agg(F.sum("learned").alias("count"))
        .withColumn("at", F.row_number().over(Window.partitionBy("bin").orderBy(key)) - 1), "word-counts")
    begin = np.zeros(4097, np.int64)
    for b, n in counts.groupBy("bin").count().collect():
        begin[b + 1] = n
    begin = np.cumsum(begin)
    total, kinds, size, most = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    spelling = SpellingModel(counts.where("count > 0"))
    free = DISCOUNT * kinds / total if total else 1.0
    odd = 1 / (total + kinds + 1)

    def judged(batches):
        for batch in batches:
            seen = batch.column("count").to_numpy()
            spelled = spelling.score(batch.column("word").to_pylist())
            p = np.maximum(seen - DISCOUNT, 0) / max(total, 1) + free * 10.0 ** np.maximum(spelled, -290)
            at = begin[batch.column("bin").to_numpy()] + batch.column("at").to_numpy()
            for file, values in ((keys, np.array([_key(w) for w in batch.column("word").to_pylist()], np.uint64)), (seen_by_id, seen), (share, np.maximum(p, odd))):
                np.memmap(file.path, file.dtype, "r+")[at] = values
        yield from ()

    folder = shared_folder(spark, "vocabulary")
    keys, seen_by_id, share = FlatFile(f"{folder}/key", size, (1 << 64) - 1), FlatFile(f"{folder}/count", size, most), FlatFile(f"{folder}/share", size, 1.0)
    counts.mapInArrow(judged, "done int").collect()
    start, pad = size, size + 1
    width = _bytes_for(pad)

    def numbered(batches):
        known: dict[bytes, int] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = [_tokens(t) for t in batch.column("text").to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                asked = np.array([_key(w) for w in new], np.uint64)
                order = np.argsort(asked)  # neighbours are found faster one after another
                known.update(zip([new[i] for i in order.tolist()], np.searchsorted(keys.values, asked[order]).tolist()))
                ends = np.cumsum([0, *map(len, texts)]) * width
                ids = _packed(np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64), width).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "held_out", "words"])

    texts = stored(rows.mapInArrow(numbered, f"doc_id {kind}, held_out boolean, words binary"), "numbered-texts")

    def sequences(batches, tail):
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                words = batch.column("words").to_pylist()
                lengths = np.array([len(w) // width for w in words])
                yield batch, lengths, *_laid_out(_unpacked(np.frombuffer(b"".join(words), np.uint8).reshape(-1, width)), lengths, start, tail)

    def phrases(batches):
        for _, _, words, _ in sequences(batches, [pad] * (WORDS - 1)):
            yield _grams(words, WORDS, pad)

    model = Trie(texts.where("not held_out").select("words"), WORDS, "phrases", phrases)

    def scored(batches):
        for batch, lengths, words, at in sequences(batches, []):
            inner = np.ones(len(words), bool)
            inner[at] = False
            single, times = np.ones(len(words)), np.zeros(len(words), np.int64)
            single[inner], times[inner] = share.values[words[inner]], seen_by_id.values[words[inner]]
            score, base = np.log10(model.shares(words, single)), np.log10((times + 1) / (total + kinds + 1))
            score[at] = base[at] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths), pa.array(np.add.reduceat((times > 0).astype(np.int64), at)),
                 pa.array(np.full(len(at), total)), pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(score, at))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.mapInArrow(
        scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
