"""Pack documents into token-budget batches of similar length.

Bucket boundaries minimise padding over the whole corpus: a dynamic programme
runs over the global histogram of sequence lengths, which the longest sequence
bounds. Batches fill up inside each bucket.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.storage import stored
from hydrospark.llm.tokens import vocabulary, word_ids

BUCKETS = 16
MAX_LENGTH = 8192
BATCH_TOKENS = 65_536
#: Rows numbered together in one task.
SHARD_ROWS = 100_000


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """Bucket lengths, ascending, that minimise the tokens of sequences padded to them.

    For each number of buckets, the best cost of covering the first j lengths is
    the minimum of linear functions of the j-th length, one for each last
    boundary; a monotone queue keeps those that can still win.
    """
    lengths = sorted(histogram)
    before = [0]
    for x in lengths:
        before.append(before[-1] + histogram[x])
    n, buckets = len(lengths), min(buckets, len(lengths))
    cost = [0] + [lengths[j - 1] * before[j] for j in range(1, n + 1)]
    cuts = [[0] * (n + 1)]
    for used in range(2, buckets + 1):
        new, cut, queue = cost[:], [0] * (n + 1), deque()
        for j in range(used, n + 1):
            i = j - 1  # the line cost[i] - before[i] * length comes into reach
            while len(queue) > 1:
                a, b = queue[-2], queue[-1]
                if (cost[i] - cost[a]) * (before[b] - before[a]) > (cost[b] - cost[a]) * (before[i] - before[a]):
                    break
                queue.pop()
            queue.append(i)
            at = lambda k, x=lengths[j - 1]: cost[k] - before[k] * x
            while len(queue) > 1 and at(queue[0]) >= at(queue[1]):
                queue.popleft()
            new[j], cut[j] = at(queue[0]) + lengths[j - 1] * before[j], queue[0]
        cost = new
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j:
            chosen.append(lengths[j - 1])
            j = cut[j]
    return chosen[::-1]


def pack(docs: DataFrame, tokenizer: str, buckets: int = BUCKETS, max_length: int = MAX_LENGTH, batch_tokens: int = BATCH_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every token of every document to a batch.

    A document is its tokens and an end token; one longer than max_length is cut
    into segments of that length and a rest. Returns a row for each segment: the
    key, segment (from 0), offset (its first token in the document), length,
    bucket_length (tokens with padding), batch (from 0 within the bucket) and
    slot. A batch holds as many sequences as batch_tokens allows, at least one.
    NULL and empty texts are an end token alone; repeated rows are packed as
    often as they occur; other columns are ignored.
    """

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_ids(tokenizer).lengths(texts) + 1)

    rows = docs.select(F.col(key).alias("_key"), F.arrow_udf(count, "long")(F.col(text).cast("binary")).alias("n"))
    segment = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / max_length).cast("int"))).alias("segment")
    offset = (F.col("segment") * F.lit(max_length)).cast("long")
    segments = rows.select("_key", "n", segment).select("_key", "segment", offset.alias("offset"), F.least(F.lit(max_length), F.col("n") - offset).cast("int").alias("length"))
    segments = stored(segments, "segments")

    histogram = {r["length"]: r["count"] for r in segments.groupBy("length").count().collect()}  # at most max_length rows
    lengths = best_lengths(histogram, buckets) or [max_length]
    shards = [max(1, -(-sum(n for x, n in histogram.items() if low < x <= high) // SHARD_ROWS)) for low, high in zip([0, *lengths], lengths)]
    by_length = F.lit(None).cast("int")
    by_shards = F.lit(1)
    for high, n in sorted(zip(lengths, shards, strict=True), reverse=True):
        by_length = F.when(F.col("length") <= high, high).otherwise(by_length)
        by_shards = F.when(F.col("length") <= high, n).otherwise(by_shards)

    # Rows are numbered in shards, so that a bucket with most rows is no single task.
    spread = segments.withColumn("bucket_length", by_length).withColumn("order", F.xxhash64("_key", "segment"))
    spread = spread.withColumn("shard", F.pmod("order", by_shards).cast("int"))
    sizes = spread.groupBy("bucket_length", "shard").count()
    bases = sizes.selectExpr("bucket_length", "shard", "sum(count) OVER (PARTITION BY bucket_length ORDER BY shard) - count AS base")
    numbered = spread.selectExpr("*", "row_number() OVER (PARTITION BY bucket_length, shard ORDER BY order, _key, segment) - 1 AS place")
    placed = numbered.join(bases, ["bucket_length", "shard"]).withColumn("rank", F.col("base") + F.col("place"))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return placed.select(F.col("_key").alias(key), "segment", "offset", "length", "bucket_length", F.floor(F.col("rank") / room).alias("batch"), (F.col("rank") % room).cast("int").alias("slot"))


def document_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch and slot of every segment of the documents."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary())
