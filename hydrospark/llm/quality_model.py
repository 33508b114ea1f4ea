"""Quality classifier with hierarchical empirical Bayes over sites.

A logistic model scores each document by its form. The scores of a host, and of
a section of it, say what to expect there; a site with few documents is drawn
toward the level above it. The expectation replaces the overall prior behind
the document's own evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words
from hydrospark.llm.quality_rules import measured
from hydrospark.llm.storage import stored

#: Most labelled documents that the logistic model is fitted to.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.5


def _shares(texts: pa.Array) -> pa.Array:
    """Per text: share of capitals, digits and of `!` among its bytes, and its number of bytes."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        size = np.diff(offsets)
        flags = ((data >= 65) & (data < 91), (data >= 48) & (data < 58), data == 33)
        return [words.sums(f, offsets) / np.maximum(size, 1) for f in flags]

    return words.by_piece(texts, measure, ["capitals", "digits", "shouts"], [pa.float64()] * 3)


def features(docs: DataFrame, text: str = "text") -> Column:
    """Vector of a measured document's traits, each of about unit size."""
    share = F.arrow_udf(_shares, "capitals double, digits double, shouts double")(F.col(text).cast("binary"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    traits = [
        F.log1p("n_words") / 5,
        F.exp(-F.col("n_words") / 10),
        F.log1p(10 * F.col("n_symbols") / n),
        F.log1p("n_dup_lines"),
        F.col("n_repeat_words") / n,
        F.least(F.col("word_chars") / n / 10, F.lit(5.0)),
        share["capitals"],
        10 * share["digits"],
        10 * share["shouts"],
    ]
    return F.array(F.lit(1.0), *[t.cast("double") for t in traits])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; all zero without rows."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _sample(labels: DataFrame) -> DataFrame:
    """About a fifth more labelled keys than TRAINING_ROWS, those of the smallest hashes, each label of a key once."""
    share = min(1.0, 1.2 * TRAINING_ROWS / max(1, labels.count()))
    known = labels.withColumn("h", F.xxhash64("_key"))
    return known.where(F.col("h") <= min(int(share * 2**64), 2**64 - 1) - 2**63).distinct()


def _weight(groups: DataFrame, prior: Column) -> DataFrame:
    """One row: how many documents' evidence the prior of a group is worth (weight).

    From the variance of scores within and between groups, between 1 and 1000.
    groups: sum (s), count (n) and sum of squares (q) of each one's scores.
    """
    mean = F.col("s") / F.col("n")
    spread = groups.agg(
        (F.sum(F.col("q") - mean * F.col("s")) / F.greatest(F.sum("n") - F.count("*"), F.lit(1))).alias("within"),
        (F.sum(F.col("n") * (mean - prior) ** 2) / F.sum("n")).alias("total"),
        (F.count("*") / F.sum("n")).alias("per_row"),
    )
    between = F.col("total") - F.col("within") * F.col("per_row")
    return spread.select(F.when(between > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.col("within") / between))).otherwise(F.lit(1000.0)).alias("weight"))


def _sites(rows: DataFrame, overall: float) -> DataFrame:
    """Sum, count and prior weight of the scores p of each section and of its host.

    Rows are summed by section first, so that a host with much of the corpus is
    a few rows from then on.
    """
    sections = stored(rows.groupBy("_host", "_section").agg(F.sum("p").alias("s"), F.count("*").alias("n"), F.sum(F.col("p") * F.col("p")).alias("q")), "quality-sections")
    hosts = sections.groupBy("_host").agg(*[F.sum(c).alias(c) for c in "snq"])
    # One row beside the groups.
    hosts = hosts.join(F.broadcast(_weight(hosts, F.lit(overall)).withColumnRenamed("weight", "host_weight")))
    hosts = hosts.select("_host", F.col("s").alias("host_sum"), F.col("n").alias("host_n"), "host_weight")
    host_mean = (F.col("host_sum") + F.lit(overall) * F.col("host_weight")) / (F.col("host_n") + F.col("host_weight"))
    sections = sections.join(hosts, "_host")
    sections = sections.join(F.broadcast(_weight(sections, host_mean).withColumnRenamed("weight", "section_weight")))
    return sections.withColumnsRenamed({"s": "section_sum", "n": "section_n"}).drop("q")


def score(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each document is good, from its form and its site.

    labels: the key and quality (0 or 1; other rows don't count). Returns the key,
    own_score (form alone), host_score, section_score (what other documents of the
    site suggest), quality_score and kept. Without labels every score is 0.5 and
    all is kept. Documents without a host or section form one of their own; NULL
    texts count as empty; repeated rows are scored alike.
    """
    rows = measured(docs.select(F.col(key).alias("_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"), F.coalesce(F.col(section).cast("string"), F.lit("")).alias("_section"), F.col(text).alias("_text")).withColumnRenamed("_text", "text"))
    rows = stored(rows.select("_key", "_host", "_section", features(rows).alias("x")), "quality-features")
    # At most two labels for each of a bounded number of keys.
    known = F.broadcast(_sample(labels.where("quality IN (0, 1)").select(F.col(key).alias("_key"), "quality")))
    sample = rows.join(known, "_key").select("x", "quality", "h").orderBy("h").limit(TRAINING_ROWS).toPandas()
    weights = fit_logistic(np.array(sample.x.tolist(), float).reshape(len(sample), -1), sample.quality.to_numpy(float)) if len(sample) else np.zeros(10)

    logit = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    rows = rows.select("_key", "_host", "_section", (1 / (1 + F.exp(-F.greatest(F.lit(-9.0), F.least(F.lit(9.0), logit))))).alias("p"))
    overall = rows.agg(F.avg("p")).first()[0] or 0.5
    # Written first, so that the join knows its size.
    placed = rows.join(stored(_sites(rows, overall), "quality-sites"), ["_host", "_section"])

    # What a document adds to its own site is taken out again.
    without = lambda name, prior: (F.col(f"{name}_sum") - F.col("p") + prior * F.col(f"{name}_weight")) / (F.col(f"{name}_n") - 1 + F.col(f"{name}_weight"))
    placed = placed.withColumn("host_score", without("host", F.lit(overall)))
    placed = placed.withColumn("section_score", without("section", F.col("host_score")))
    odds = lambda p: p / (1 - p)
    posterior = odds(F.col("p")) * odds(F.col("section_score")) / odds(F.lit(overall))
    placed = placed.withColumn("quality_score", posterior / (1 + posterior))
    return placed.select(F.col("_key").alias(key), F.col("p").alias("own_score"), "host_score", "section_score", "quality_score", (F.col("quality_score") >= KEEP_FROM).alias("kept"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a source's languages are its sections."""
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
