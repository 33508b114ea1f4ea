"""From raw documents to training batches.

Each stage takes the documents that the one before kept, as a table of its own
in the shared checkpoint folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.decontamination import without_leaks
from hydrospark.llm.near_duplicates import near_duplicates
from hydrospark.llm.packing import pack
from hydrospark.llm.personal_data import redact
from hydrospark.llm.quality_rules import judge
from hydrospark.llm.storage import stored
from hydrospark.llm.tokens import vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host that mostly fails; NULL and empty texts fail."""
    rows = docs.select("text", "source", F.struct("*").alias("row"))  # measures don't replace columns of their names
    return judge(rows).where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group; texts without words all stay.

    Rows that repeat a doc_id share its fate.
    """
    dropped = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table, also with small edits."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batch and slot of every segment of the documents."""
    return pack(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
