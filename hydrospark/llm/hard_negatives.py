"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of whole numbers. Rows lie in buckets of one label and
similar length, each with the sorted list of every coordinate of its unit
vectors. The score an anchor still needs bounds the angle to it, and with that
the values of every coordinate: the ranges of the anchor's largest coordinates
are looked up in their lists, and only rows within all of them are scored.
Buckets too short for every anchor of a block never meet it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.llm.storage import stored
from hydrospark.llm.whitening import fixed_point, matrix

SCALE = 256
#: Rows of a bucket; their ranks in a list are two-byte integers.
BUCKET_ROWS = 4096
BLOCK_ROWS = 256
#: Coordinates of an anchor whose lists are searched.
FOCUS = 6
#: Anchors that keep more than this share of a bucket are scored against all of it, together.
_MANY = 0.2
_LOWEST = -(1 << 62)
#: Allows for rounding in lengths and angles.
_SLACK = 1e-9


def _packed(x: np.ndarray) -> tuple[int, bytes]:
    """Whole numbers with the fewest bytes for each that hold them all."""
    size = next(s for s in (1, 2, 4, 8) if s == 8 or not x.size or max(int(x.max()), ~int(x.min())) < 1 << (8 * s - 1))
    return size, x.astype(f"i{size}").tobytes()


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of at most so many rows with one label (the second column)."""
    for batch in batches:
        label = batch.column(1).to_numpy()
        edges = [0, *(np.flatnonzero(label[1:] != label[:-1]) + 1), len(label)]
        for first, last in zip(edges, edges[1:]):
            for k in range(first, last, size):
                yield batch.slice(k, min(size, last - k))


def _record(run: pa.RecordBatch) -> tuple[dict, np.ndarray, np.ndarray]:
    """What buckets and blocks have in common, with the order of their keys and the unit vectors."""
    keys = run.column(0).to_numpy()
    order = np.argsort(keys, kind="stable")
    width = int(np.diff(run.column(2).offsets.to_numpy()).max())
    x = matrix(run.column(2), width)[order]
    length = np.sqrt((x.astype(float) ** 2).sum(1))
    size, vectors = _packed(x)
    record = {"label": run.column(1)[0].as_py(), "longest": float(length.max()), "keys": keys[order].tobytes(), "width": width, "size": size, "vectors": vectors}
    return record, order, x / np.maximum(length, 1)[:, None]


_RECORD = "label long, longest double, keys binary, width long, size long, vectors binary"


def build_index(rows: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Store rows (key, label, x) as buckets with the rank of each row in every coordinate's list."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, bucket_rows):
            record, _, unit = _record(run)
            ranks = np.argsort(np.argsort(unit, axis=0, kind="stable"), axis=0).T
            yield pa.RecordBatch.from_pylist([record | {"ranks": ranks.astype("<i2").tobytes()}])

    length = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    spread = rows.select("key", "label", "x", length.alias("length")).repartitionByRange("label", "length", "key")
    buckets = spread.sortWithinPartitions("label", F.desc("length"), "key").mapInArrow(build, f"{_RECORD}, ranks binary")
    return stored(buckets, "vector-buckets")


def _blocks(anchors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Store anchors (key, label, x, and lists low and high of the limits of the scores they look for) in blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, block_rows):
            record, order, _ = _record(run)
            bands = int(np.diff(run.column(3).offsets.to_numpy()).max())
            limits = []
            for column, empty in ((3, -_LOWEST), (4, _LOWEST)):
                filled = np.full((len(run), bands), empty)
                filled[np.arange(bands) < np.diff(run.column(column).offsets.to_numpy())[:, None]] = run.column(column).flatten().to_numpy()
                limits.append(filled[order])
            yield pa.RecordBatch.from_pylist([record | {"least": int(limits[0].min()), "bands": bands, "low": limits[0].tobytes(), "high": limits[1].tobytes()}])

    spread = anchors.select("key", "label", "x", "low", "high").repartitionByRange("label", "key").sortWithinPartitions("label", "key")
    return stored(spread.mapInArrow(build, f"{_RECORD}, least long, bands long, low binary, high binary"), "anchor-blocks")


class _Vectors:
    """The rows of a bucket or block."""

    def __init__(self, record: dict):
        self.keys = np.frombuffer(record["keys"], np.int64)
        self.x = np.frombuffer(record["vectors"], f"i{record['size']}").reshape(len(self.keys), -1).astype(float if record["size"] < 4 else np.int64)
        self.length = np.sqrt((self.x.astype(float) ** 2).sum(1))
        self.longest = record["longest"]

    def scores(self, mine: np.ndarray | int, other: "_Vectors", theirs: np.ndarray | slice) -> np.ndarray:
        width = min(self.x.shape[1], other.x.shape[1])  # shorter vectors count as filled with zeros
        return (self.x[mine, :width] @ other.x[theirs, :width].T).astype(np.int64)


class _Bucket(_Vectors):
    def __init__(self, record: dict):
        super().__init__(record)
        self.ranks = np.frombuffer(record["ranks"], "<i2").reshape(-1, len(self.keys))
        unit = (self.x / np.maximum(self.length, 1)[:, None]).T
        lists = np.empty_like(unit)
        np.put_along_axis(lists, self.ranks.astype(np.int64), unit, 1)
        # One ascending array: the values of the k-th list lie between 3k - 1 and 3k + 1.
        self.lists = (lists + 3 * np.arange(len(lists))[:, None]).ravel()


class _Block(_Vectors):
    """Anchors with the best rows found so far in each of their bands of scores."""

    def __init__(self, record: dict, count: int):
        super().__init__(record)
        self.count, self.bands = count, record["bands"]
        self.need, self.high = (np.frombuffer(record[k], np.int64).reshape(-1, self.bands).copy() for k in ("low", "high"))
        self.owner, self.score, self.key = np.zeros((3, 0), np.int64)
        unit = self.x / np.maximum(self.length, 1)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
        self.angle = np.arccos(np.clip(np.take_along_axis(unit, self.focus, 1), -1, 1))

    def search(self, bucket: _Bucket) -> None:
        """Add the rows of a bucket that belong to the best."""
        least = self.need.min(1)
        reach = self.length * bucket.longest
        asking = np.flatnonzero(least <= reach * (1 + _SLACK))
        # A unit vector at most `wide` away from the anchor's has coordinates within `wide` of its angles to the axes.
        wide = np.where(least > 0, np.arccos(np.clip(least / np.maximum(reach, 1) - _SLACK, -1, 1)), np.pi)[:, None]
        focus = self.focus < bucket.x.shape[1]
        at = 3 * np.minimum(self.focus, max(bucket.x.shape[1] - 1, 0))
        first = np.searchsorted(bucket.lists, at + np.cos(np.minimum(self.angle + wide, np.pi)) - _SLACK) - at // 3 * len(bucket.keys)
        last = np.searchsorted(bucket.lists, at + np.cos(np.maximum(self.angle - wide, 0)) + _SLACK, "right") - at // 3 * len(bucket.keys)
        found, many = [], []
        for k in asking:
            if least[k] <= 0:
                many.append(k)
                continue
            inside = np.ones(len(bucket.keys), bool)
            for f, a, b, known in zip(self.focus[k], first[k], last[k], focus[k]):
                if known and b - a < len(inside):
                    inside &= (bucket.ranks[f] >= a) & (bucket.ranks[f] < b)
            rows = np.flatnonzero(inside)
            if len(rows) > _MANY * len(inside):
                many.append(k)
            elif len(rows):
                score = self.scores(k, bucket, rows)
                good = score >= least[k]
                found.append((np.full(good.sum(), k), rows[good], score[good]))
        if many:
            many = np.array(many)
            score = self.scores(many, bucket, slice(None))
            a, b = np.nonzero(score >= least[many, None])
            found.append((many[a], b, score[a, b]))
        if found:
            self._keep(*(np.concatenate(part) for part in zip(*found)), bucket)

    def _keep(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray, bucket: _Bucket) -> None:
        key = bucket.keys[row]
        other = key != self.keys[anchor]
        owners, scores, keys = [self.owner], [self.score], [self.key]
        for band in range(self.bands):
            fits = other & (score >= self.need[anchor, band]) & (score <= self.high[anchor, band])
            owners.append(anchor[fits] * self.bands + band)
            scores.append(score[fits])
            keys.append(key[fits])
        owner, score, key = map(np.concatenate, (owners, scores, keys))
        order = np.lexsort((key, -score, owner))
        owner = owner[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        best = order[place < self.count]
        self.owner, self.score, self.key = owner[place < self.count], score[best], key[best]
        full = order[place == self.count - 1]
        self.need.ravel()[owner[place == self.count - 1]] = score[full]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch({"anchor": self.keys[self.owner // self.bands], "band": (self.owner % self.bands).astype(np.int32), "key": self.key, "score": self.score})


def _best(anchors: DataFrame, index: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best rows of the index, with an equal or another label, in each band of each anchor: anchor, band, key, score, rank."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[bytes, _Block] = {}
        bucket, raw = None, b""
        for batch in batches:
            for k in range(len(batch)):
                record, block = batch.column(0)[k].as_py(), batch.column(1)[k]
                if record["keys"] != raw:
                    bucket, raw = _Bucket(record), record["keys"]
                name = block["keys"].as_py()
                if name not in blocks:
                    blocks[name] = _Block(block.as_py(), count)
                blocks[name].search(bucket)
        for block in blocks.values():
            yield block.rows()

    buckets, blocks = index.select(F.struct("*").alias("bucket")), anchors.select(F.struct("*").alias("block"))
    # Ranges, since an equality would gather all buckets of a frequent label in one task.
    label = F.col("bucket.label").between(F.col("block.label"), F.col("block.label"))
    reach = F.col("bucket.longest") * F.col("block.longest") * (1 + _SLACK) >= F.col("block.least")
    partial = buckets.join(blocks, (label if same_label else ~label) & reach).mapInArrow(search, "anchor long, band int, key long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "key"))
    return partial.withColumn("rank", place).where(F.col("rank") <= count)


def _share(score: Column, percent: int) -> Column:
    """The largest whole number that is at most so many hundredths of a whole score."""
    part = score * percent
    return ((part - F.pmod(part, F.lit(100))) / 100).cast("long")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    scale: int = SCALE, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """The best-scoring negatives of each anchor and positive that stay under the positive's score.

    Vectors become whole numbers, floor(scale * entry); a score is their inner
    product and must fit a long. An anchor's positives are its best other rows of
    the same label; the negatives of a positive are the best rows of other labels
    with low to high percent of its score. Equal scores go by smaller key.
    Returns anchor_id, positive_id, rank, negative_id and both scores.

    Rows with a NULL key, label or vector, or an entry that is not finite, take no
    part; other columns are ignored. Repeated rows count as often as they occur,
    though an anchor is searched for once and never matches its own key. Anchors
    without a positive or without a row in the band are absent.
    """
    clean = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    clean = stored(fixed_point(clean.dropna(subset=["key", "label"]), scale, "vector").drop("vector"), "scaled-vectors")
    index = build_index(clean)
    anchors = clean.where("is_anchor").groupBy("key").agg(F.min(F.struct("label", "x")).alias("row")).select("key", "row.*")
    anchors = stored(anchors, "anchors")

    open_band = anchors.select("*", F.array(F.lit(_LOWEST)).alias("low"), F.array(F.lit(-_LOWEST)).alias("high"))
    near = stored(_best(_blocks(open_band), index, positives, same_label=True), "positives")
    bands = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))  # `positives` at most
    limits = bands.select(
        F.col("anchor").alias("key"),
        F.transform("found", lambda p: -_share(-p["score"], low)).alias("low"),
        F.transform("found", lambda p: _share(p["score"], high)).alias("high"),
    )
    far = _best(_blocks(anchors.join(limits, "key")), index, negatives, same_label=False)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("band"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
