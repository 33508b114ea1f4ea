"""Find benchmark items inside documents, also with small edits.

Windows of words are embedded by a random walk that copies the current word
and moves on or stays as a random bit of the word says (the CGK embedding).
Two windows at a small edit distance fall into step again after each edit, so
their outputs agree at most steps. Hash tables over a few sampled steps propose
places, and an exact edit distance decides. Short items have too few steps for
that: they are cut into one part more than they may have edits, and looked for
wherever one of the parts occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words

#: Share of an item's words that may differ.
MAX_EDITS = 0.2
#: Items with fewer words must occur as they are.
MIN_WORDS = 11
#: Items of up to so many words are also found by their parts, which misses none.
PARTS_WORDS = 44
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 5_000
#: Documents are looked at from every fourth word; items are entered at as many shifts.
STRIDE = 4
#: Window lengths in words. Longer items are covered by several windows.
WINDOWS = (8, 16, 32)
TABLES, SAMPLES = 4, 5
U64 = np.uint64

#: Everything in ASCII but letters and digits separates words.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _sampled_steps() -> list[tuple[int, np.ndarray]]:
    """For each table, its window length and steps of the walk.

    A walk makes about one move in two steps. The first table of each length
    stays within as many steps as words, which no walk can leave.
    """
    random = np.random.default_rng(7)
    return [(size, np.sort(random.choice(size if k == 0 else size * 3 // 2, SAMPLES, replace=False))) for size in WINDOWS for k in range(TABLES)]


_STEPS = _sampled_steps()


def embed(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of the windows at `start` in every table, with which of them lie before `end`.

    The bit that moves a walk at step t is bit t of the word's hash.
    """
    codes = np.append(codes, U64(0))
    at = start.copy()
    keys = [np.full(len(start), k + 1, U64) for k in range(len(_STEPS))]
    inside = [np.ones(len(start), bool) for _ in _STEPS]
    for step in range(int(max(s[-1] for _, s in _STEPS)) + 1):
        word = codes[at]
        for k, (_, steps) in enumerate(_STEPS):
            if step in steps:
                keys[k] = (keys[k] ^ word) * U64(0x9E3779B97F4A7C15)
                keys[k] ^= keys[k] >> U64(29)
                inside[k] &= at < end
        at = np.minimum(at + ((word >> U64(step)) & U64(1)).astype(np.int64), len(codes) - 1)
    for k in range(len(_STEPS)):
        yield k, keys[k], inside[k]


def edit_distance_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least number of word edits that turn the item into a run of the text, and where that run ends.

    One bit for each word of the item holds whether the distance rises or falls
    there; a word of the text updates all of them at once.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, score = full, 0, len(item)
    best = (score, 0)
    for place, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        stay = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (full & ~(stay | rises)), rises & stay
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises, falls = (down | (full & ~(stay | up))) & full, up & stay & full
        best = min(best, (score, place), key=lambda x: x[0])
    return best


def _allowed(n: int) -> int:
    """Edits that an item of n words may have."""
    return int(MAX_EDITS * n) if n >= MIN_WORDS else 0


def _run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, U64)
    for k in range(size):
        out = out * U64(0x9E3779B97F4A7C15) + codes[k : k + n]
    return out


def _around(codes: np.ndarray) -> np.ndarray:
    """For the 32 and the 64 words from each place on, which of 64 bits their hashes set."""
    bits = np.append(U64(1) << (codes & U64(63)), np.zeros(64, U64))
    rows = []
    for size in (1, 2, 4, 8, 16, 32):
        bits[:-size] |= bits[size:].copy()
        if size >= 16:
            rows.append(bits.copy())
    return np.stack(rows)


class ItemIndex:
    """Hash tables of the items of one block; its size is bounded by the block."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.items, keys, values = ids, [], [], []
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for data, offsets in words.pieces(_lower(texts)):
            table = words.Words(data, offsets, _SEPARATORS)
            for first, last in zip(table.first[:-1], table.first[1:], strict=True):
                self.items.append(table.hash[first:last].tolist())
                self._add_parts(parts, len(self.items) - 1)
                if last - first < MIN_WORDS:
                    continue
                places = np.arange(first, last)
                for k, code, inside in embed(table.hash, places, np.full(len(places), last)):
                    size = _STEPS[k][0]
                    wanted = inside & ((places - first) % size < STRIDE)
                    keys.append(code[wanted])
                    values.append(np.stack([np.full(wanted.sum(), len(self.items) - 1), places[wanted] - first], 1))
        self.distinct = [set(x) for x in self.items]
        self.allowed = np.array([_allowed(len(x)) for x in self.items], np.int64)
        self.wide = np.array([len(x) + 2 * _allowed(len(x)) > 32 for x in self.items], np.int64)
        self.bits = np.array([sum({1 << (w & 63) for w in x}) for x in self.items], U64)
        self.parts = {}
        for size, rows in parts.items():
            codes = np.array([x[0] for x in rows], U64)
            order = np.argsort(codes, kind="stable")
            self.parts[size] = codes[order], np.array([x[1:] for x in rows], np.int64)[order]
        keys = np.concatenate(keys) if keys else np.zeros(0, U64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.values = np.concatenate(values)[order] if values else np.zeros((0, 2), np.int64)
        # A bit for each key's low bits turns away almost all windows.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.keys & U64((1 << 22) - 1)).astype(np.int64)] = True

    def _add_parts(self, parts: dict[int, list[tuple[int, int, int]]], item: int) -> None:
        """Enter an item's parts: one more than it may have edits, so that one of them stays whole."""
        codes = self.items[item]
        if not 0 < len(codes) <= PARTS_WORDS:
            return
        n = _allowed(len(codes)) + 1
        for k in range(n):
            first, last = k * len(codes) // n, (k + 1) * len(codes) // n
            run = np.array(codes[first:last], U64)
            parts.setdefault(last - first, []).append((int(_run_codes(run, last - first)[0]), item, first))

    def _by_parts(self, table: words.Words) -> set[tuple[int, int, int]]:
        """Text, item and start wherever a part of an item occurs among enough of its other words."""
        tried: set[tuple[int, int, int]] = set()
        around = _around(table.hash)
        for size, (keys, values) in self.parts.items():
            codes = _run_codes(table.hash, size)
            low = np.searchsorted(keys, codes)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == codes)
            low, counts = low[at], np.searchsorted(keys, codes[at], "right") - low[at]
            entry = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            at, (item, shift) = np.repeat(at, counts), values[entry].T
            begin = at - shift
            seen = around[self.wide[item], np.maximum(begin - self.allowed[item], 0)]
            near = np.bitwise_count(self.bits[item] & ~seen) <= self.allowed[item]  # each absent word takes an edit
            near &= table.text[at] == table.text[at + size - 1]
            tried.update(zip(table.text[at[near]].tolist(), item[near].tolist(), (begin[near] // STRIDE * STRIDE).tolist(), strict=True))
        return tried

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """For each text, its items with the fewest edits found, their word position and passage."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        table = words.Words(data, offsets, _SEPARATORS)
        place = np.arange(len(table.hash)) - table.first[table.text]
        start = np.flatnonzero(place % STRIDE == 0)
        tried = self._by_parts(table)
        for _, code, _ in embed(table.hash, start, start):
            met = np.flatnonzero(self.seen[(code & U64((1 << 22) - 1)).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, code[met], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                at = int(start[met[k]])
                for item, shift in self.values[low[k] : high[k]].tolist():
                    tried.add((int(table.text[at]), item, (at - shift) // STRIDE * STRIDE))
        for text, item, begin in tried:
            codes = self.items[item]
            allowed = _allowed(len(codes))
            low = max(int(table.first[text]), begin - allowed)
            high = min(int(table.first[text + 1]), begin + STRIDE + len(codes) + allowed)
            near = table.hash[low:high].tolist()
            if len(self.distinct[item].difference(near)) > allowed:  # each absent word takes an edit
                continue
            edits, end = edit_distance_within(codes, near)
            if edits <= allowed:
                found[text, item] = min(found.get((text, item), (edits, low + end)), (edits, low + end))
        out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        for (text, item), (edits, end) in sorted(found.items()):
            first = max(int(table.first[text]), end - len(self.items[item]))
            passage = data[table.start[first] : table.end[end - 1]].tobytes().decode("utf-8", "replace")
            out[text].append({"item": self.ids[item], "edits": edits, "item_words": len(self.items[item]), "word": first - int(table.first[text]), "passage": passage})
        return out


_MATCH = pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()), ("word", pa.int64()), ("passage", pa.string())])


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())


def _search(index: Broadcast) -> Callable[[Column], Column]:
    def search(texts: pa.Array) -> pa.Array:
        found = [x for piece in words.pieces(_lower(texts)) for x in index.value.matches(*piece)]
        return pa.array(found, pa.list_(_MATCH))

    return F.arrow_udf(search, "array<struct<item long, edits int, item_words int, word long, passage string>>")


def leaks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[Column]:
    """For each block of items, a column that lists a document's matches from its `text` column.

    The items of one block are held on the driver and sent to every task.
    """
    rows = benchmark.select(F.col(item).cast("long"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator()
    while block := [r for r, _ in zip(rows, range(BLOCK_ITEMS))]:
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in block], pa.array([r[1] for r in block], pa.string())))
        yield _search(index)(F.col("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document and benchmark item that it holds with at most a fifth of its words edited.

    Words are runs of letters and digits in lower case. Returns the key, item_id,
    edits, item_words, word (where the passage starts) and passage. Documents
    without a match and NULL texts don't appear; items under eleven words only
    where they occur without edits;
    repeated rows of either table appear as often as they occur.
    """
    found = None
    for column in leaks(benchmark):
        rows = docs.select(F.col(key), F.explode(column).alias("m")).select(key, F.col("m.item").alias("item_id"), "m.edits", "m.item_words", "m.word", "m.passage")
        found = rows if found is None else found.union(rows)
    if found is None:
        return docs.where(F.lit(False)).selectExpr(key, "0L AS item_id", "0 AS edits", "0 AS item_words", "0L AS word", "'' AS passage")
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that hold no benchmark item; NULL texts stay."""
    for column in leaks(benchmark):
        docs = docs.where(F.size(column) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
