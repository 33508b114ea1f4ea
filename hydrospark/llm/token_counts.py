"""Token counts of documents from counts of their distinct pre-tokens.

Each distinct pre-token of the corpus is split into pieces once. The most
frequent ones, a bounded table, go to every task; the few others of a document
are joined by their hash. No token ids are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words
from hydrospark.llm.storage import stored
from hydrospark.llm.tokens import load, vocabulary

#: Most pre-tokens that are sent to every task (12 bytes each).
COMMON = 500_000
TOKEN_LIMIT = 2048

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(b',.;:!?*%$&#"')] = True


class PreTokens(words.Words):
    """Words cut once more where punctuation follows a letter, as the vocabulary does."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        super().__init__(data, offsets)
        cut = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
        cut = cut[~np.isin(cut, offsets)]
        self.start = np.sort(np.concatenate([self.start, cut]))
        self.end = np.sort(np.concatenate([self.end, cut]))
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hash = words.span_hashes(data, self.start, self.end)


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("code", use_threads=False).aggregate([("word", "one"), ("n", "sum")]).rename_columns(["code", "word", "n"])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens of a partition with their frequencies, a million at a time."""
    held: list[pa.Table] = []
    for batch in batches:
        for data, offsets in words.pieces(batch.column(0)):
            table = PreTokens(data, offsets)
            code, at, n = np.unique(table.hash, return_index=True, return_counts=True)
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(table.start[at].tolist(), table.end[at].tolist(), strict=True)]
            held.append(pa.table({"code": code.view(np.int64), "word": pa.array(found, pa.binary()), "n": n}))
            if sum(map(len, held)) > 1_000_000:
                held = [_merged(held)]
                if len(held[0]) > 700_000:
                    yield from held.pop().to_batches(100_000)
    if held:
        yield from _merged(held).to_batches(100_000)


def _frequencies(common: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> pa.Array:
    """Tokens of the common pre-tokens of each text, and the other ones with their frequencies."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        table, texts = PreTokens(data, offsets), len(offsets) - 1
        code = table.hash.view(np.int64)
        at = np.minimum(np.searchsorted(common[0], code), max(len(common[0]) - 1, 0))
        known = common[0][at] == code if len(common[0]) else np.zeros(len(code), bool)
        pieces = np.zeros(len(code), np.int64)
        pieces[known] = common[1][at[known]]
        text, code = table.text[~known], code[~known]
        order = np.lexsort((code, text))
        text, code = text[order], code[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (code[1:] != code[:-1])])) if len(text) else np.zeros(0, np.int64)
        per_text = np.bincount(text[new], minlength=texts)
        return [words.sums(pieces, table.first), words.lists(code[new], per_text, pa.int64()), words.lists(np.diff(np.append(new, len(text))), per_text, pa.int32())]

    return words.by_piece(texts, measure, ["known", "codes", "counts"], [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())])


def piece_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct pre-token of the only column (binary): code, n (occurrences), pieces."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.Table.from_batches([b]) for b in batches]
        if held:
            merged, library = _merged(held), load(tokenizer)
            for part in merged.to_batches(20_000):
                encoded = library.encode_batch_fast([w.decode("utf-8", "replace") for w in part.column(1).to_pylist()], add_special_tokens=False)
                yield pa.record_batch({"code": part.column(0), "n": part.column(2), "pieces": pa.array([len(x) for x in encoded], pa.int32())})

    distinct = texts.mapInArrow(_distinct, "code long, word binary, n long")
    return distinct.repartition("code").mapInArrow(count, "code long, n long, pieces int")


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, common: int = COMMON, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every row's whole text, as the library would give it without added tokens.

    Returns the key, n_bytes (UTF-8), n_tokens and over_limit. NULL and empty
    texts have zero tokens; repeated rows appear as often as they occur; other
    columns are ignored. Pre-tokens are matched by a 64-bit hash.
    """
    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    pieces = stored(piece_counts(texts.select("_text"), tokenizer), "piece-counts")
    # The lowest frequency, in eighths of a power of two, that at most `common` pre-tokens reach.
    level = F.floor(F.log2("n") * 8)
    cut, total = None, 0
    for row in pieces.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > common:
            break
        cut = row.level
    head = pieces.where(level >= (cut if cut is not None else 1 << 20)).select("code", "pieces").toArrow()
    code, size = (head.column(k).to_numpy() for k in range(2))
    order = np.argsort(code)
    frequent = docs.sparkSession.sparkContext.broadcast((code[order], size[order]))

    frequencies = F.arrow_udf(lambda t: _frequencies(frequent.value, t), "known long, codes array<long>, counts array<int>")
    rows = texts.select("_key", F.monotonically_increasing_id().alias("_row"), F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long").alias("n_bytes"), frequencies("_text").alias("f"))
    # Each row's first entry holds its known tokens under a code of its own, so that rows without others stay.
    own = F.struct(F.xxhash64("_row").alias("code"), F.lit(0).alias("count"), F.col("f.known").alias("known"), "n_bytes", "_key")
    rest = F.transform(F.arrays_zip("f.codes", "f.counts"), lambda x: F.struct(x["codes"].alias("code"), x["counts"].alias("count"), F.lit(None).cast("long").alias("known"), F.lit(None).cast("long").alias("n_bytes"), F.lit(None).cast(texts.schema["_key"].dataType).alias("_key")))
    entries = rows.select("_row", F.explode(F.concat(F.array(own), rest)).alias("e")).select("_row", "e.*")
    tokens = F.coalesce("known", F.lit(0)) + F.col("count") * F.coalesce("pieces", F.lit(0))
    counted = entries.join(pieces.select("code", "pieces"), "code", "left").groupBy("_row").agg(F.max("_key").alias(key), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
    return counted.select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary())
