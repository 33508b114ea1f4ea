"""Find and redact personal data.

Fixed formats (email, IP address, payment card, international phone number) are
found by rule and always count. Generous patterns propose further spans, which
may overlap; boosted trees judge them by their format and what stands before
them, and a threshold calibrated on held-out examples selects what is redacted.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.boosting import BoostedTrees

BASE_KINDS = ("email", "ip", "card", "phone")
#: Further kinds: a number of an account, card or phone; a key or password; an address written out.
ADDED_KINDS = ("number", "secret", "contact")
KINDS = (*BASE_KINDS, *ADDED_KINDS)
#: Least share of personal data among what the trees select, on held-out examples.
PRECISION = 0.98

Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PROPOSALS = {
    "number": re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}(?![A-Za-z])"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"),
}
_WRITTEN_DOMAIN = re.compile(r" ?(?:\(at\)|\[at\]|@) ?\w[\w-]*+ ?(?:\(dot\)|\[dot\]|\.) ?\w{2,}+")
_HINTS = re.compile(r"token|key|secret|passw|pwd|auth|card|account|iban|konto|cuenta|compte|phone|tel|call|mobile|mail|contact|ssn|id", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the four fixed formats, leftmost and non-overlapping within each."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            found.append((start, done, "email"))
        else:
            done = at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _contacts(text: str) -> Iterator[Span]:
    """Addresses, also written out, found from their sign leftwards."""
    done = 0
    for m in _WRITTEN_DOMAIN.finditer(text):
        start = m.start()
        while start > done and (text[start - 1].isalnum() or text[start - 1] in "_."):
            start -= 1
        while text[start] == "." and start < m.start():
            start += 1
        if start < m.start():
            yield start, m.end(), "contact"
        done = m.end()


def proposals(text: str) -> Iterator[Span]:
    for kind, pattern in _PROPOSALS.items():
        yield from ((*m.span(), kind) for m in pattern.finditer(text))
    yield from _contacts(text)


def traits(text: str, span: Span) -> list[float]:
    """Format of a span and hints in the 24 characters before it."""
    start, end, kind = span
    s, before = text[start:end], text[max(0, start - 24) : start]
    groups = re.findall(r"[0-9]+", s)
    digits = "".join(groups)
    return [
        KINDS.index(kind),
        len(s),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        sum(c.isalpha() for c in s),
        sum("A" <= c <= "Z" for c in s),
        s.count(".") + s.count("/"),
        s.count("-") + s.count(" "),
        float("(" in s),
        float(s[0] == "+"),
        -sum(c / len(s) * math.log2(c / len(s)) for c in Counter(s).values()),
        float(bool(_HINTS.search(before))),
        float(before[-1:] in ('"', "'", "=", ":")),
        float(len(groups) == 3 and len(digits) <= 8),
        float(bool(digits) and luhn(digits)),
    ]


def _examples() -> tuple[np.ndarray, np.ndarray]:
    """Training spans: invented personal data and the harmless numbers and names that resemble it."""
    r = np.random.default_rng(11)
    number = lambda n: "".join(map(str, r.integers(0, 10, n)))
    pick = lambda *options: options[r.integers(len(options))]
    chars = lambda alphabet, n: "".join(alphabet[i] for i in r.integers(0, len(alphabet), n))
    word = lambda: chars("abcdefghilmnoprstuv", r.integers(3, 9))
    personal = [
        lambda: number(16),
        lambda: pick(" ", "-").join(number(4) for _ in range(4)),
        lambda: f"({number(3)}) {number(3)}-{number(4)}",
        lambda: f"{number(3)}-{number(3)}-{number(4)}",
        lambda: f"0{number(2)} {number(3)} {number(5)}",
        lambda: f"{number(3)}-{number(2)}-{number(4)}",
        lambda: chars("0123456789abcdef", pick(32, 40, 64)),
        lambda: chars("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", r.integers(20, 60)),
        lambda: pick("AKIA", "sk-", "ghp_") + chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", r.integers(16, 36)),
        lambda: f"{word()}.{word()} (at) {word()} (dot) {pick('com', 'org', 'net')}",
        lambda: f"{word()}[at]{word()}.{pick('com', 'org', 'de')}",
    ]
    harmless = [
        lambda: f"{r.integers(1, 29):02}/{r.integers(1, 13):02}/{r.integers(1900, 2030)}",
        lambda: f"{r.integers(1900, 2030)}-{r.integers(1, 13):02}-{r.integers(1, 29):02}",
        lambda: f"{r.integers(1900, 2030)}-{r.integers(1900, 2030)}",
        lambda: f"{r.integers(1, 999)} {number(3)} {number(3)}",
        lambda: f"{r.integers(1, 999)}.{number(3)}.{number(3)}",
        lambda: f"{r.integers(0, 9)}.{number(r.integers(6, 15))}",
        lambda: f"{r.integers(1, 99)}.{r.integers(0, 99)}.{r.integers(0, 9999)}.{r.integers(300, 9999)}",
        lambda: number(r.integers(7, 9)),
        lambda: " ".join(str(x) for x in r.integers(1, 100, r.integers(5, 12))),
        lambda: f"97{pick('8', '9')}-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        lambda: f"{word()}-{word()}-{word()}-{r.integers(1, 100)}",
        lambda: f"{word()}_{word()}_{word()}{r.integers(0, 9)}",
        lambda: f"/{word()}/{word()}/{word()}/{r.integers(1, 2000)}",
    ]
    hints = ("token = \"", "key: ", "card ", "tel. ", "account ", "password=", "contact ")
    rows, labels = [], []
    for label, makers in ((1, personal), (0, harmless)):
        for make in makers:
            for _ in range(240):
                before = f"{word()} {word()} " + (pick(*hints) if r.random() < (0.4 if label else 0.05) else "")
                text = before + make() + pick(" ", ", ", ". ") + word()
                for span in proposals(text):
                    rows.append(traits(text, span))
                    labels.append(label)
    return np.array(rows, float), np.array(labels, float)


@functools.cache
def model() -> tuple[BoostedTrees, float]:
    """The trees and the lowest score at which held-out examples keep the wanted precision."""
    x, y = _examples()
    held = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~held], y[~held])
    p = trees.predict(x[held])
    order = np.argsort(-p)
    precise = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1) >= PRECISION
    return trees, max(0.5, float(p[order][np.flatnonzero(precise)[-1]])) if precise.any() else 1.1


def find_spans(texts: list[str | None], trees: BoostedTrees, threshold: float) -> list[tuple[list[Span], list[Span]]]:
    """Base spans and all spans of each text; added ones overlap neither base spans nor each other."""
    base = [base_spans(t) if t else [] for t in texts]
    offered = [(k, s) for k, t in enumerate(texts) if t for s in proposals(t)]
    score = trees.predict(np.array([traits(texts[k], s) for k, s in offered], float)) if offered else np.zeros(0)
    every = [list(b) for b in base]
    taken: dict[int, bytearray] = {}  # a byte for each character, 1 in a span
    for i in np.argsort(-score, kind="stable"):
        k, (start, end, kind) = offered[i]
        if score[i] < threshold:
            break
        if k not in taken:
            taken[k] = bytearray(len(texts[k]))
            for a, b, _ in base[k]:
                taken[k][a:b] = b"\1" * (b - a)
        if taken[k].find(1, start, end) < 0:
            taken[k][start:end] = b"\1" * (end - start)
            every[k].append((start, end, kind))
    return [(b, sorted(e, key=lambda s: (s[0], KINDS.index(s[2])))) for b, e in zip(base, every, strict=True)]


_SPANS = "array<struct<start int, end int, kind string>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs with base_spans and spans: start, end (exclusive) and kind in code points.

    NULL and empty texts have none; repeated rows have theirs each. Texts are
    searched whole, in time that grows with their length. Input columns of these
    names are replaced.
    """
    fitted = model()

    def search(texts: pa.Array) -> pa.Array:
        found = [x for k in range(0, len(texts), 1000) for x in find_spans(texts.slice(k, 1000).to_pylist(), *fitted)]
        columns = [pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in row[k]] for row in found], _ARROW_SPANS) for k in range(2)]
        return pa.StructArray.from_arrays(columns, names=["base_spans", "spans"])

    rows = docs.withColumn("_found", F.arrow_udf(search, f"base_spans {_SPANS}, spans {_SPANS}")(F.col(text)))
    return rows.withColumns({"base_spans": F.col("_found.base_spans"), "spans": F.col("_found.spans")}).drop("_found")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of docs with every span of the text replaced by its kind in brackets.

    All columns stay as they are but for the text; overlapping spans become one.
    NULL and empty texts stay.
    """
    fitted = model()

    def replace(texts: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for k in range(0, len(texts), 1000):
            rows = texts.slice(k, 1000).to_pylist()
            for t, (_, spans) in zip(rows, find_spans(rows, *fitted), strict=True):
                parts, done = [], 0
                for start, end, kind in spans:
                    if start >= done:
                        parts += [t[done:start], f"[{kind}]"]
                    done = max(done, end)
                out.append("".join([*parts, t[done:]]) if spans else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, F.arrow_udf(replace, "string")(F.col(text)))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by fixed format, a digest of those spans, and all spans."""
    rows = personal_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
