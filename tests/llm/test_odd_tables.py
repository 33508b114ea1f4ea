"""Every text operator and pipeline stage on empty tables, and on documents whose extra columns clash with working names.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydrospark.llm import decontamination, hard_negatives, language_id, line_dedup, main_text, near_duplicates, packing, personal_data, quality_model, quality_rules, token_counts, tokens, whitening

QUERIES = [
    decontamination.benchmark_leaks,
    tokens.document_tokens,
    near_duplicates.near_duplicate_documents,
    token_counts.document_token_counts,
    language_id.document_languages,
    packing.document_batches,
    quality_model.document_scores,
    quality_rules.document_quality,
    personal_data.document_personal_data,
    main_text.page_texts,
    whitening.whitened_embeddings,
    line_dedup.documents_without_repeated_lines,
]
#: Names that the operators use for columns of their own.
CLASHING = ["_id", "_key", "_text", "_host", "n_words", "n_shingles", "n_tokens", "kept", "code", "codes", "component", "node", "bands", "h", "x", "p", "s", "n", "spans", "ids", "token", "item_id", "word"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_embeddings_have_no_negatives(spark, empty_dir):
    assert hard_negatives.hard_negatives(spark.read.parquet(f"{empty_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=lambda s: s if isinstance(s, str) else "")
def test_stages_on_empty_and_clashing_documents(spark, small_dir, empty_dir, name, stage):
    assert stage(spark, spark.read.parquet(f"{empty_dir}/documents.parquet"), empty_dir).collect() == []
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plain = stage(spark, docs, small_dir)
    more = stage(spark, docs.selectExpr("*", *[f"'{c}' AS {c}" for c in CLASHING]), small_dir)
    if stage is not corpus_pipeline.packing:
        assert more.columns == docs.columns + CLASHING
        assert more.where(" OR ".join(f"{c} != '{c}'" for c in CLASHING)).isEmpty()
    assert sorted(map(str, more.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_verdicts_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", "a.example", "mine")], "doc_id long, text string, source string, _host string")
    assert [(r._host, r.n_words, r.kept) for r in quality_rules.judge(docs).collect()] == [("mine", 3, False)]
