"""Connected components of a link table, by union-find in parts and star steps across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.storage import stored


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to the smallest of its group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent[top] != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = np.array([x for x in parent if parent[x] != x], np.int64)
    if len(nodes):
        yield pa.record_batch({"a": pa.array([root(x) for x in nodes.tolist()], pa.int64()), "b": nodes})


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    links: columns a and b (long). Returns node and component; nodes without a
    link don't appear. Each round first merges what one partition knows, then
    links every node's larger neighbours to its smallest one (large star) and
    its smaller ones likewise (small star), until nothing changes. Rounds grow
    with the logarithm of the longest chain.
    """
    local = lambda rows: rows.mapInArrow(_union_find, "a long, b long")
    edges = stored(local(links.select(F.col("a").cast("long"), F.col("b").cast("long"))), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("low"))
        # The smaller neighbours of b meet at the smallest; b itself does too.
        smaller = larger.join(least, "b").where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        edges = stored(smaller.union(least.select(F.col("low").alias("a"), "b")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
