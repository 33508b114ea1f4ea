"""Remove lines that many documents share, except from one of them.

Every long line sets two bits in a Bloom filter of lines seen once and, if
they are set already, in a second one of lines seen twice. Only lines that the
second filter suspects are shuffled, as digests; exact counts then decide, and
false suspicions cost some traffic but change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words
from hydrospark.llm.storage import stored

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
#: Bits of each filter. With far more lines than this has room for, more lines than need be are shuffled.
FILTER_BITS = 1 << 28
#: Bits that are merged together.
_SEGMENT = 1 << 20
#: Lines whose bits a task gathers before it passes them on.
_HELD = 1 << 19
#: Rows that the most frequent lines are joined apart from; there are at most so many such lines.
_HOT_LINES = 10_000


class LongLines:
    """The lines of a stretch of texts whose key has at least so many code points, in order.

    A key is the line without ASCII white space at its ends, A-Z in lower case.
    text, line: numbers of the text and of the line in it; start, end: the key's
    place in `data`; code: 64-bit hash; new: whether the text has it first here.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_length: int):
        breaks, texts = np.flatnonzero(data == 10), np.arange(len(offsets) - 1)
        owner = np.searchsorted(offsets, breaks, "right") - 1
        before = np.searchsorted(breaks, offsets)
        start, end, text = np.empty((3, len(texts) + len(breaks)), np.int64)
        start[texts + before[:-1]], start[np.arange(len(breaks)) + 1 + owner] = offsets[:-1], breaks + 1
        end[texts + before[1:]], end[np.arange(len(breaks)) + owner] = offsets[1:], breaks
        text[:] = np.repeat(texts, np.diff(before) + 1)
        line = np.arange(len(text)) - (texts + before[:-1])[text]

        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~words.SPACES[data]
        edge = np.diff(solid.astype(np.int8))
        firsts, lasts = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)  # runs without white space, also across texts
        a, b = np.searchsorted(lasts, start, "right"), np.searchsorted(firsts, end, "left") - 1
        filled = (a <= b) & (start < end)
        start, end, text, line, a, b = (x[filled] for x in (start, end, text, line, a, b))
        start, end = np.maximum(start, firsts[a]), np.minimum(end, lasts[b])

        points = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=points[1:])
        long = points[end] - points[start] >= min_length
        self.start, self.end, self.text, self.line = start[long], end[long], text[long], line[long]
        self.data = words.LOWER[data]
        self.code = words.span_hashes(self.data, self.start, self.end)
        order = np.lexsort((self.line, self.code, self.text))
        same = (self.text[order][1:] == self.text[order][:-1]) & (self.code[order][1:] == self.code[order][:-1])
        self.new = np.ones(len(order), bool)
        self.new[order[1:][same]] = False

    def bits(self, size: int) -> np.ndarray:
        """The two filter bits of each line."""
        return np.stack([self.code & words.U64(size - 1), (self.code >> words.U64(32)) & words.U64(size - 1)]).astype(np.int64)


def _marks(min_length: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bits that the lines of each partition set, by segment, and which of them more than once."""

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        bit, n = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.flatnonzero(np.concatenate([[True], bit[1:] // _SEGMENT != bit[:-1] // _SEGMENT]))
        counts = np.diff(np.append(cuts, len(bit)))
        return pa.record_batch({
            "segment": (bit[cuts] // _SEGMENT).astype(np.int32),
            "bits": words.lists(bit % _SEGMENT, counts, pa.int32()),
            "again": words.lists(n > 1, counts, pa.bool_()),
        })

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for data, offsets in words.pieces(batch.column(0)):
                lines = LongLines(data, offsets, min_length)
                held.append(lines.bits(size)[:, lines.new].ravel())
                if sum(map(len, held)) > _HELD:
                    yield passed_on(held)
                    held = []
        if any(map(len, held)):
            yield passed_on(held)

    return mark


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter's bits of each segment; rows come in order of segments."""
    at, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
    packed = lambda: pa.record_batch({"segment": pa.array([at], pa.int32()), "twice": pa.array([np.packbits(twice).tobytes()])})
    for batch in batches:
        for segment, bits, again in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            if segment != at:
                if at is not None:
                    yield packed()
                at, once, twice = segment, np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
            bits, again = bits.values.to_numpy(), again.values.to_numpy(zero_copy_only=False)
            twice[bits] |= once[bits] | again
            once[bits] = True
    if at is not None:
        yield packed()


def seen_twice(texts: DataFrame, min_length: int = MIN_LENGTH, size: int = FILTER_BITS) -> np.ndarray:
    """The filter of lines that several of the texts (the only column, binary) hold, as packed bits."""
    marks = texts.mapInArrow(_marks(min_length, size), "segment int, bits array<int>, again array<boolean>")
    merged = marks.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, "segment int, twice binary")
    found = np.zeros(size // 8, np.uint8)
    for segment, bits in merged.collect():  # size / 8 bytes in all
        found[segment * _SEGMENT // 8 : (segment + 1) * _SEGMENT // 8] = np.frombuffer(bits, np.uint8)
    return found


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Lines to drop: _id, _code (of the text) and _lines, their numbers from 0.

    docs: _id long, _code long and _text binary.
    """
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs.select("_text"), min_length, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in words.pieces(batch.column(2)):
                lines = LongLines(data, offsets, min_length)
                first, second = lines.bits(filter_bits)
                seen = lambda bit: twice.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1
                hit = np.flatnonzero(seen(first) & seen(second))
                raw = lines.data.tobytes()
                digest = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(lines.start[hit].tolist(), lines.end[hit].tolist(), strict=True)]
                owner = pa.array(row + lines.text[hit])
                yield pa.record_batch({
                    "_id": batch.column(0).take(owner),
                    "_code": batch.column(1).take(owner),
                    "line": lines.line[hit].astype(np.int32),
                    "key": pa.array(digest, pa.binary()),
                    "new": lines.new[hit],
                })
                row += len(offsets) - 1

    found = stored(docs.mapInArrow(suspects, "_id long, _code long, line int, key binary, new boolean"), "suspected-lines")
    counted = found.groupBy("key").agg(F.count_if("new").alias("documents"), F.max("_id").alias("keeper"))
    repeats = stored(counted.where(F.col("documents") >= min_documents), "repeated-lines")
    # The lines of a key may be a large part of all, so the most frequent keys, a bounded number, go to every task.
    often = (repeats.agg(F.sum("documents")).first()[0] or 0) // _HOT_LINES
    hot = repeats.where(F.col("documents") > often).select("key", F.col("keeper").alias("hot"))
    marked = found.drop("new").join(F.broadcast(hot), "key", "left")
    rest = marked.where("hot IS NULL").join(repeats.where(F.col("documents") <= often).select("key", "keeper"), "key")
    both = marked.where("hot IS NOT NULL").withColumn("keeper", F.col("hot")).unionByName(rest)
    return both.where("_id <> keeper").groupBy("_id", "_code").agg(F.collect_set("line").alias("_lines"))


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines of these numbers."""
    kept = []
    for text, numbers in zip(texts, dropped, strict=True):
        if numbers.is_valid:
            gone = set(numbers.as_py())
            kept.append(b"\n".join(x for k, x in enumerate(text.as_py().split(b"\n")) if k not in gone))
        else:
            kept.append(text.as_py())
    return pa.array(kept, pa.binary())


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS, filter_bits: int = FILTER_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that at least min_documents of them hold, but for the one with the largest key.

    Lines are compared without white space at their ends and in lower case (A-Z);
    shorter ones than min_length code points always stay. Adds n_lines (before)
    and n_dropped; columns of these names are replaced. A NULL text is empty and
    becomes one empty line; a text may lose all its lines and be empty. A NULL
    key counts as the smallest. Rows that repeat a key count as documents of
    their own, and where theirs is the largest, all of them keep the line.
    """
    own = docs.drop("n_lines", "n_dropped").withColumn("_text", F.coalesce(F.col(text).cast("binary"), F.lit(b"")))
    own = own.withColumn("_id", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))).withColumn("_code", F.xxhash64("_text"))
    dropped = repeated_lines(own.select("_id", "_code", "_text"), min_length, min_documents, filter_bits)
    joined = own.join(dropped, ["_id", "_code"], "left")
    breaks = F.octet_length("_text") - F.octet_length(F.translate(F.col("_text").cast("string"), "\n", ""))
    made = joined.withColumn(text, F.arrow_udf(_without, "binary")("_text", "_lines").cast("string"))
    made = made.withColumn("n_lines", (breaks + 1).cast("long")).withColumn("n_dropped", F.coalesce(F.size("_lines"), F.lit(0)).cast("long"))
    return made.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before, lines dropped and the SHA-256 of what is left of every document."""
    kept = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
