"""Language identification for documents that may mix languages.

Byte trigrams counted over all labelled training texts give each language a
likelihood for every word. Expectation-maximisation then finds the shares of
the languages in a document, and a penalised likelihood decides how many of
them it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm import words

TRIGRAMS = 1 << 16
ROUNDS = 8
#: What a further language must add to a document's log-likelihood, per logarithm of its number of words.
PENALTY = 1.5
UNKNOWN = "und"


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte; a text has spaces before it."""
    one, two = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    one[1:], two[2:] = data[:-1], data[:-2]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    one[starts] = two[starts] = 32
    two[starts[starts + 1 < len(data)] + 1] = 32
    code = (two * np.uint32(65_599) + one) * np.uint32(65_599) + data
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        first = 0
        for data, offsets in words.pieces(_lower(batch.column(0))):
            own, first = langs[first : first + len(offsets) - 1], first + len(offsets) - 1
            code, inside = _trigrams(data, offsets), ~words.SPACES[data]
            for lang in set(own):
                chosen = np.repeat(own == lang, np.diff(offsets)) & inside
                totals[lang] = totals.get(lang, 0) + np.bincount(code[chosen], minlength=TRIGRAMS)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "code": used, "n": counts[used]})


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of each trigram bucket, from all rows with a label.

    What reaches the driver is bounded by the number of languages times buckets.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text), F.col(lang))
    counts = labelled.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(pc.unique(counts.column("lang")).to_pylist())
    table = np.full((len(langs), TRIGRAMS), 0.1)
    table[np.searchsorted(langs, counts.column("lang").to_pylist()) if langs else [], counts.column("code").to_numpy()] += counts.column("n").to_numpy()
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32) if langs else table


def shares(likelihood: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Languages of each text in falling order of their share, and the shares, 0 for those it doesn't hold.

    likelihood: words x languages, scaled within each word; first: first word of
    each text and the end; every text has a word.
    """
    sizes, langs = np.diff(first), likelihood.shape[1]
    text = np.repeat(np.arange(len(sizes)), sizes)
    share = np.full((len(sizes), langs), 1 / langs)
    for _ in range(ROUNDS):
        part = likelihood * share[text]
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first[:-1], axis=0) / sizes[:, None]
    order = np.argsort(-share, axis=1, kind="stable")
    share = np.take_along_axis(share, order, 1)
    held = np.cumsum(share, 1)
    part = np.cumsum(np.take_along_axis(likelihood, order[text], 1) * share[text], 1) / held[text]
    fit = np.add.reduceat(np.log(np.maximum(part, 1e-300)), first[:-1], axis=0)
    best = np.argmax(fit - PENALTY * np.log(sizes + 1.0)[:, None] * np.arange(langs), axis=1)
    share[np.arange(langs) > best[:, None]] = 0
    return order, share / share.sum(1, keepdims=True)


def _letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a letter of any script."""
    ascii_letter = (data | 32) - np.uint8(97) < 26
    found = words.sums(ascii_letter, offsets) > 0
    for k in np.flatnonzero(~found & (words.sums(data >= 128, offsets) > 0)):
        found[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _predict(langs: list[str], table: np.ndarray, texts: pa.Array) -> pa.Array:
    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        spans, code, texts = words.Words(data, offsets), _trigrams(data, offsets), len(offsets) - 1
        best, score = np.full(texts, UNKNOWN, object), np.zeros(texts)
        mixture: list[list[dict]] = [[] for _ in range(texts)]
        known = np.flatnonzero(_letters(data, offsets)) if langs else []
        if len(known):
            fit = np.empty((len(spans.start), len(langs)))
            for k in range(len(langs)):
                running = np.concatenate([[0.0], np.cumsum(table[k][code], dtype=np.float64)])
                fit[:, k] = running[spans.end] - running[spans.start]
            fit = np.exp(fit - fit.max(1, keepdims=True)) + 1e-12
            filled = np.flatnonzero(np.diff(spans.first))
            order, share = shares(fit, np.append(spans.first[filled], len(spans.start)))
            at = np.searchsorted(filled, known)
            names = np.array(langs, object)
            best[known], score[known] = names[order[at, 0]], share[at, 0]
            for k, row in zip(known, at, strict=True):
                mixture[k] = [{"lang": langs[x], "share": s} for x, s in zip(order[row], share[row].tolist(), strict=True) if s > 0]
        return [pa.array(best, pa.string()), score, pa.array(mixture, _MIXTURE)]

    return words.by_piece(_lower(texts), measure, ["lang_pred", "score", "mixture"], [pa.string(), pa.float64(), _MIXTURE])


_MIXTURE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def identify(docs: DataFrame, langs: list[str], table: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of docs with lang_pred, its share of the words as score, and the mixture of languages.

    Texts that are NULL or have no letter, and all texts if no language was
    learned, get `und`, score 0 and an empty mixture. Input columns of these
    names are replaced; repeated rows are treated alike.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, table))
    predict = F.arrow_udf(lambda t: _predict(*model.value, t), "lang_pred string, score double, mixture array<struct<lang string, share double>>")
    rows = docs.withColumn("_lang", predict(F.col(text)))
    return rows.withColumns({c: F.col(f"_lang.{c}") for c in ("lang_pred", "score", "mixture")}).drop("_lang")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), *model).drop("text")
