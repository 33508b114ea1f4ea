"""Quality rules with host verdicts.

Each text is measured against a few rules. The share of failing documents of a
host says how far to trust the rest of it: rates are shrunk toward the overall
rate by a beta prior fitted to all hosts, so that a host with few documents is
not condemned by one of them, and the verdict is joined back to its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words
from hydrospark.llm.storage import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
#: A host whose shrunk failure rate is above this is rejected as a whole.
MAX_HOST_RATE = 0.75

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]] if len(keys) else np.zeros(0, bool)
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    table = words.Words(data, offsets)
    per_byte = lambda flags: words.sums(flags, offsets)
    in_word = ~words.SPACES[data]
    # Words covered by a window that the same text has elsewhere: +1 where it starts, -1 behind it.
    at, code = table.windows(WINDOW)
    twice, _ = _repeated(words.mix(code + table.text[at].astype(np.uint64)))
    edges = np.zeros(len(table.hash) + WINDOW + 1, np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + WINDOW] -= 1
    covered = np.cumsum(edges)[: len(table.hash)] > 0
    # Lines: split at each line feed and at the end of each text.
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([breaks, offsets[:-1]]))
    starts = starts[starts < len(data)]
    ends = np.unique(np.concatenate([breaks, offsets[1:]]))
    ends = ends[np.searchsorted(ends, starts, "right")]
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(table.start, ends) > np.searchsorted(table.start, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, "right") - 1
    _, later = _repeated(words.mix(words.span_hashes(data, starts, ends) + text.astype(np.uint64)))
    return [
        np.diff(table.first),
        per_byte(in_word & ((data & 0xC0) != 0x80)),
        per_byte(_SYMBOLS[data]),
        np.bincount(text[later], minlength=len(offsets) - 1),
        words.sums(covered, table.first),
    ]


def _measures(texts: pa.Array) -> pa.Array:
    return words.by_piece(texts, _measure, MEASURES, [pa.int64()] * len(MEASURES))


def measured(docs: DataFrame) -> DataFrame:
    """The rows of docs with one column for each measure, base_failed and rule_failed.

    n_words: words; word_chars: code points in words; n_symbols: characters of
    `#*$%&|<>`; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in runs of five found twice or more in the text.
    A NULL or empty text has zero of each and fails. base_failed: too few words
    or too many repeated; rule_failed: that, or too many symbols for its words.
    """
    measure = F.arrow_udf(_measures, ", ".join(f"{m} long" for m in MEASURES))
    rows = docs.withColumn("_measures", measure(F.col("text").cast("binary")))
    rows = rows.withColumns({m: F.col(f"_measures.{m}") for m in MEASURES}).drop("_measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")
    return rows.withColumns({"base_failed": failed, "rule_failed": failed | symbols})


def host_rates(rows: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The beta prior has the mean and the between-host variance of all hosts'
    rates (method of moments), with a weight of one to a thousand documents.
    """
    hosts = rows.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failed"))
    n, failed = F.col("host_docs"), F.col("host_failed")
    overall = hosts.agg(F.sum(failed).alias("f"), F.sum(n).alias("n"), F.sum(failed * failed / n).alias("ff"), F.sum(n * n).alias("nn"), F.count("*").alias("k"))
    mean = F.col("f") / F.col("n")
    within = mean * (1 - mean)
    # Variance between hosts, from the weighted squares less what chance alone adds.
    between = (F.col("ff") - F.col("n") * mean * mean - (F.col("k") - 1) * within) / (F.col("n") - F.col("nn") / F.col("n"))
    weight = F.when((F.col("k") > 1) & (between > 0), F.greatest(F.lit(1.0), F.least(F.lit(1000.0), within / between - 1))).otherwise(F.lit(1000.0))
    prior = overall.select(mean.alias("_mean"), weight.alias("_weight"))
    # One row of totals beside the hosts.
    return hosts.join(F.broadcast(prior)).select("_host", "host_docs", "host_failed", ((failed + F.col("_mean") * F.col("_weight")) / (n + F.col("_weight"))).alias("host_rate"))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of docs with measures, host_rate and the verdict `kept`.

    A document stays if it passes every rule and its host's shrunk failure
    rate is at most max_host_rate. Documents without a host form one host.
    Input columns named like an output column are replaced; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    rows = measured(docs)
    rates = stored(host_rates(rows, host).select("_host", "host_rate"), "host-rates")  # its size decides the kind of join
    joined = rows.drop("host_rate", "kept").join(rates, rows[host].eqNullSafe(rates["_host"]), "left").drop(rates["_host"])
    return joined.withColumn("kept", ~F.col("rule_failed") & (F.col("host_rate") <= max_host_rate))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures, host failure rate and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept", "source", "host_rate")
