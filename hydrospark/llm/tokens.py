"""Token ids of documents as Parquet files that can be read selectively.

One row per document in ascending key order: its key, the position of its
first token within the file's partition, the number of tokens and the ids as a
list column. Ids are dictionary-encoded, keys and positions delta-encoded; row
groups and pages are small enough for the page index to skip most of a file,
and lengths can be read without touching the ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hydrospark.llm.words import LOWER, SPACES, pieces, sums
from hydrospark.session import output_path

#: Id appended to every document.
END_ID = 2
#: Words whose ids a Python worker remembers, and the longest of them in bytes.
KNOWN_WORDS = 150_000
LONGEST_KNOWN = 64
#: Bytes of text whose unseen words are encoded together.
BYTES_TOGETHER = 1 << 20

# Letters of ASCII and Latin-1, in the two bytes of UTF-8 for the latter, and punctuation.
_LETTER, _SECOND, _MARK = np.zeros((3, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SECOND[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True
_MARK[list(b',.;:!?*%$&#"')] = True
#: Words of these lower-case letters alone are one pre-token that nothing normalises.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Bytes of these letters that byte-level vocabularies write as another character than Latin-1 does.
_BYTE_NAMES = {"\x9f": "\u0141", "\xa0": "\u0142", "\xad": "\u0143"}


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> Tokenizer:
    """The library's tokenizer for a vocabulary that drops white space.

    Only then are the ids of a text those of its words one after another.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    ids = lambda text: library.encode(text, add_special_tokens=False).ids
    if ids("now, then\n and") != ids("now,") + ids("then") + ids("and"):
        raise ValueError(f"{path} keeps white space in its tokens; word-wise encoding needs a vocabulary that drops it")
    return library


class WordIds:
    """Ids of words as little-endian 32-bit integers; the unseen words of many texts are encoded together.

    Texts are cut into words, and their ids put together, a stretch of texts at
    a time. Remembers the words seen last, so that common ones are encoded once
    and memory is bounded.
    """

    def __init__(self, path: str):
        self.library = load(path)
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.large_binary())
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # A special token between words keeps their ids apart.
        self.between = special[0] if special else None
        one = lambda text: self.library.encode(text, add_special_tokens=False).ids
        self.any_case = one("A Thing OF") == one("a thing of")
        self.special = [t.encode().lower() if self.any_case else t.encode() for t in special]
        # For plain words the model alone is faster.
        self.model = self.library.model
        accented = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        samples = ["a", "thing", "zyxwvut", "".join(accented), *accented]
        self.plain = self._model_ids([w.encode() for w in samples]) == [np.array(one(w), "<u4").tobytes() for w in samples]

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Parts of the texts whose ids, one after another, are those of the texts, and the number of each text's first.

        Texts are cut at white space and before punctuation that follows a
        letter; the vocabulary never joins the two to one piece.
        """
        low = LOWER[data] if self.any_case else data.copy()
        inside = ~SPACES[data]
        letter = _LETTER[low]
        letter[1:] |= (low[:-1] == 0xC3) & _SECOND[low[1:]]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = letter[:-1] & _MARK[low[1:]]
        raw = low.tobytes()
        for special in self.special:  # texts with special tokens are cut at white space alone, and keep their case
            at = raw.find(special)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right"))
                first, last = offsets[text - 1], offsets[text]
                low[first:last], begins[first:last] = data[first:last], False
                at = raw.find(special, last)
        begins[1:-1] |= inside[1:] & ~inside[:-1]
        begins[offsets] = True
        start = np.flatnonzero(begins[:-1] & inside)
        before = np.zeros(len(data) + 1, np.int32)
        np.cumsum(inside, out=before[1:])
        ends = pa.py_buffer(np.append(before[start], before[-1]))
        return pa.Array.from_buffers(pa.binary(), len(start), [None, ends, pa.py_buffer(low[inside])]), np.searchsorted(start, offsets)

    def _model_ids(self, words: list[bytes]) -> list[bytes]:
        tokenize, text = self.model.tokenize, b" ".join(words).decode("latin-1")
        for byte, name in _BYTE_NAMES.items():
            text = text.replace(byte, name)
        ids = [[t.id for t in tokenize(w)] for w in text.split(" ")] if words else []
        return [struct.pack(f"<{len(x)}I", *x) for x in ids]

    def _library_ids(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        if not texts:
            return []
        if self.between is None or any(self.between in t for t in texts):
            return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.array(self.library.encode_batch_fast([self.between.join(texts)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == self.library.token_to_id(self.between)).tolist()
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends)], [*ends, len(ids)], strict=True)]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these distinct words."""
        ids: dict[bytes, bytes] = {}
        for first in range(0, len(words), 5_000):
            some = words[first : first + 5_000]
            plain = [w for w in some if self.plain and _PLAIN.fullmatch(w)]
            other = list(set(some).difference(plain))
            ids.update(zip(plain, self._model_ids(plain), strict=True))
            ids.update(zip(other, self._library_ids(other), strict=True))
        return [ids[w] for w in words]

    def _ids(self, distinct: pa.Array) -> pa.Array:
        """The ids of each of these distinct words, which are remembered before all others."""
        found = pc.index_in(distinct, value_set=self.known)
        unseen = found.is_null().to_numpy(zero_copy_only=False)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        at[unseen] = len(self.known) + np.arange(unseen.sum())
        new = pa.array(self._encoded(distinct.filter(found.is_null()).to_pylist()), pa.large_binary())
        ids = pa.concat_arrays([self.known_ids, new]).take(pa.array(at))
        short = pa.array(np.flatnonzero(pc.binary_length(distinct).to_numpy() <= LONGEST_KNOWN)[:KNOWN_WORDS])
        others = np.ones(len(self.known), bool)
        others[at[~unseen]] = False
        others = pa.array(np.flatnonzero(others)[: KNOWN_WORDS - len(short)])
        self.known = pa.concat_arrays([distinct.take(short), self.known.take(others)])
        self.known_ids = pa.concat_arrays([ids.take(short), self.known_ids.take(others)])
        return ids

    def _stretches(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Of each stretch of a binary array: the ids of its distinct words, its words as positions in these, and each text's first word."""
        for data, offsets in pieces(texts, size=BYTES_TOGETHER):
            words, first = self._words(data, offsets)
            coded = words.dictionary_encode()
            yield self._ids(coded.dictionary), coded.indices, first

    def token_ids(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of stretches of a binary array's texts, and where each whole text's ids begin, with the end."""
        for ids, words, first in self._stretches(texts):
            _, ends, data = ids.take(words).buffers()
            ends = np.frombuffer(ends, np.int64) if len(words) else np.zeros(1, np.int64)
            ends = ends[first] // 4
            yield np.frombuffer(data, "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4"), ends

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each whole text of a binary array."""
        counts = [sums(pc.binary_length(ids).to_numpy()[words.to_numpy()] // 4, first) for ids, words, first in self._stretches(texts)]
        return np.concatenate([np.zeros(0, np.int64), *counts])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each whole text."""
        return [ids[a:b].tobytes() for ids, at in self.token_ids(pa.array(texts, pa.binary())) for a, b in itertools.pairwise(at)]


@functools.cache
def word_ids(path: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of every row's whole text under path; returns the files' rows.

    Rows go to files in ascending order of the integer key; rows that repeat a
    key follow each other. NULL and empty texts have the end id alone. Other
    columns are ignored. Columns of the files: the key, part (rank of the
    partition), offset (tokens of the partition before this row), n_tokens and
    tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, before = word_ids(tokenizer), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            first = 0
            for ids, at in table.token_ids(batch.column(1)):
                rows = batch.slice(first, len(at) - 1)
                offsets = at + np.arange(len(at))  # with an end id after each text
                tokens = pa.array(np.insert(ids, at[1:], end_id).view("<i4"))
                yield pa.record_batch({"id": rows.column(0), "part": pa.array([part] * len(rows), pa.int32()), "offset": before + offsets[:-1], "n_tokens": np.diff(offsets), "tokens": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens)})
                before += int(offsets[-1])
                first += len(rows)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    encoded = ordered.mapInArrow(encode, "id long, part int, offset long, n_tokens long, tokens array<int>").withColumnRenamed("id", key)
    options = {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": str(32 << 20),
        "parquet.page.row.count.limit": "1000",
        f"parquet.enable.dictionary#{key}": "false",
        "parquet.enable.dictionary#offset": "false",
    }
    encoded.write.options(**options).parquet(path)
    return docs.sparkSession.read.schema(encoded.schema).parquet(path)


def with_starts(rows: DataFrame) -> DataFrame:
    """The rows of token files with start: the tokens of all rows before each."""
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition of the files, sent to every task so that no token list is shuffled.
    bases = totals.selectExpr("part", "sum(total) OVER (ORDER BY part) - total AS base")
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("offset")).drop("base")


def _checksums(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    ids, offsets = tokens.values.to_numpy(zero_copy_only=False).astype("<u4"), tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return start, length and checksum of each from the files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = with_starts(write_tokens(docs, output_path(spark, "tokens"), vocabulary()))
    return rows.select("doc_id", "start", "n_tokens", F.arrow_udf(_checksums, "long")("tokens").alias("ids_crc32"))
