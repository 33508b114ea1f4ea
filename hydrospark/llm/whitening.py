"""Whiten embeddings along the exact principal axes of their distinct vectors.

Entries become integers (a multiple of 1/scale), so that counts, sums and the
scatter matrix n * sum(x x') - S S' are exact whatever the order of the rows.
The matrix's characteristic polynomial is found modulo many primes, one task
for each group of them, and put together by the Chinese remainder theorem. Its
roots are isolated by counting sign changes, which for real roots alone is
exact; inverse iteration on the nearly singular matrix gives each axis. All of
this depends on the number of dimensions only, never on the number of rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.storage import stored

SCALE = 64
COMPONENTS = 16
#: Primes per task of the characteristic polynomial.
PRIMES_PER_TASK = 32
#: Bits to which eigenvalues are isolated before inverse iteration refines them.
ROOT_BITS = 64
#: Decimal digits of inverse iteration.
DIGITS = 60

_EXACT = 1 << 53


def fixed_point(rows: DataFrame, scale: int = SCALE, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite entries, with x: floor(scale * entry) of each."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & usable).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer rows of a list array; shorter ones are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def _products(rows: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Sum of v v' over the rows, where v is 1 followed by the vector x, or by what `change` makes of it.

    Whole numbers are summed exactly. Each task returns one matrix, as rows that Spark adds up.
    """
    kind = "decimal(38,0)" if change is None else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for first in range(0, len(batch), 2000):
                x = matrix(batch.column(0).slice(first, 2000), width)
                v = np.hstack([np.ones((len(x), 1), x.dtype), x]) if change is None else np.hstack([np.ones((len(x), 1)), change(x)])
                if change is not None:
                    total = total + v.T @ v
                elif len(v) * max(int(v.max()), -int(v.min())) ** 2 < _EXACT:
                    whole = v.astype(float)
                    total = total + (whole.T @ whole).astype(np.int64).astype(object)
                else:
                    total = total + v.T.astype(object) @ v.astype(object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            sums = total[i, j]
            values = pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0)) if change is None else pa.array(sums)
            yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": values})

    sums = rows.select("x").mapInArrow(partial, f"i int, j int, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = sums.collect()  # (width + 1)(width + 2) / 2 rows at most
    size = 1 + max((r.j for r in found), default=0)
    result = np.zeros((size, size), object if change is None else float)
    for r in found:
        result[r.i, r.j] = result[r.j, r.i] = int(r.total) if change is None else r.total
    return result


def primes_below(top: int) -> Iterator[int]:
    """Primes under top (at most 2**32) in falling order."""

    def passes(n: int, base: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        x = pow(base, odd, n)
        return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))

    for n in range(top - 1 - top % 2, 61, -2):
        if all(passes(n, base) for base in (2, 3, 5, 7)):
            yield n


def characteristic_residues(residues: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, constant first, of det(t I - A) modulo each prime (under 2**31).

    residues: one matrix for each prime. A similarity transform clears each
    column under the subdiagonal; the polynomial then follows column by column.
    """
    h, (count, d, _) = residues.astype(np.int64), residues.shape
    every, p1, p2 = np.arange(count), primes[:, None], primes[:, None, None]
    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[every, pivot].copy()
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, pivot].copy()
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, k + 1, k], primes, strict=True)])
        factor = h[:, k + 2 :, k] * inverse[:, None] % p1
        h[:, k + 2 :, k:] = (h[:, k + 2 :, k:] - factor[:, :, None] * h[:, None, k + 1, k:] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p2).sum(2)) % p1
    leading = np.zeros((d + 1, count, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, :, 0] = 1
    for m in range(1, d + 1):
        new = leading[m]
        new[:, 1:] = leading[m - 1, :, :-1]
        new -= h[:, m - 1, m - 1, None] * leading[m - 1] % p1
        chain = np.ones(count, np.int64)
        for i in range(1, m):
            chain = chain * h[:, m - i, m - i - 1] % primes
            new -= (h[:, m - i - 1, m - 1] * chain % primes)[:, None] * leading[m - i - 1] % p1
        new %= p1
    return leading[d]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(t I - A), constant first, of a positive semidefinite integer matrix.

    The k-th coefficient is at most binomial(d, k) * (trace / d)**k, which says how many primes are enough.
    """
    d, trace = len(scatter), int(np.trace(scatter))
    bits = d * (max(trace // d, 1).bit_length() + 1) + d + 2
    chosen, supply = [], primes_below(1 << 31)
    while len(chosen) * 30 < bits:
        chosen.append(next(supply))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PRIMES_PER_TASK):
                primes = batch.column(0).slice(first, PRIMES_PER_TASK).to_numpy()
                found = characteristic_residues(np.stack([(scatter % int(p)).astype(np.int64) for p in primes]), primes)
                yield pa.record_batch({"prime": primes, "residues": pa.array(list(found), pa.list_(pa.int64()))})

    tasks = -(-len(chosen) // PRIMES_PER_TASK)
    rows = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks).mapInArrow(solve, "prime long, residues array<long>").collect()
    modulus = 1
    for p in chosen:
        modulus *= p
    totals = [0] * (d + 1)
    for prime, residues in rows:
        rest = modulus // prime
        unit = rest * pow(rest, -1, prime)
        totals = [t + r * unit for t, r in zip(totals, residues, strict=True)]
    return [c - modulus if 2 * (c := t % modulus) > modulus else c for t in totals]


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[Fraction]:
    """The largest positive roots in falling order, as often as they occur, with so many right bits.

    For a monic polynomial whose roots are all real and not negative. The roots
    above a number are then exactly the sign changes of the polynomial moved there.
    """
    d = len(coefficients) - 1
    positive = d - next(k for k, c in enumerate(coefficients) if c)

    def scaled(at: Fraction) -> tuple[list[int], int]:
        shift = at.denominator.bit_length() - 1  # denominators are powers of two
        return [c << shift * (d - k) for k, c in enumerate(coefficients)], at.numerator

    def above(at: Fraction) -> int:
        moved, a = scaled(at)
        for low in range(d):
            for k in range(d - 1, low - 1, -1):
                moved[k] += a * moved[k + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def odd_above(at: Fraction) -> bool:
        terms, a = scaled(at)
        value = 0
        for c in reversed(terms):
            value = value * a + c
        return value < 0

    roots: list[Fraction] = []
    top = Fraction(1 << (abs(coefficients[d - 1]) + 1).bit_length()) if d else Fraction(1)
    waiting = [(Fraction(0), top, positive, 0)]  # low, high, roots in (low, high], roots above high
    while waiting and len(roots) < count:
        low, high, inside, over = waiting.pop()
        if not inside:
            continue
        if (high - low) * (1 << bits) <= high:
            roots += [(low + high) / 2] * inside
            continue
        middle = (low + high) / 2
        upper = int(odd_above(middle) != bool(over % 2)) if inside == 1 else above(middle) - over
        waiting += [(low, middle, inside - upper, over + upper), (middle, high, upper, over)]
    return roots[:count]


def principal_axes(scatter: np.ndarray, roots: list[Fraction]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (rows) at the isolated roots, by inverse iteration in long decimals.

    The vectors of a repeated root are some orthogonal basis of its space.
    """
    d, draw = len(scatter), random.Random(1)
    values, axes = [], []
    with localcontext() as context:
        context.prec = DIGITS
        whole = np.array([[Decimal(int(c)) for c in row] for row in scatter], object).reshape(d, d)
        least = sum(whole.diagonal(), Decimal(0)).scaleb(-DIGITS + 10) if d else Decimal(0)
        for root in roots:
            a = whole.copy()
            a[np.arange(d), np.arange(d)] -= Decimal(root.numerator) / Decimal(root.denominator)
            steps = []
            for k in range(d):
                pivot = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, pivot]] = a[[pivot, k]]
                if abs(a[k, k]) < least:
                    a[k, k] = least
                factor = a[k + 1 :, k] / a[k, k]
                a[k + 1 :, k:] -= factor[:, None] * a[None, k, k:]
                steps.append((pivot, factor))
            v = np.array([Decimal(draw.randrange(1, 10**6)) for _ in range(d)], object)
            for _ in range(4):
                for k, (pivot, factor) in enumerate(steps):
                    v[[k, pivot]] = v[[pivot, k]]
                    v[k + 1 :] -= factor * v[k]
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1 :] * v[k + 1 :]).sum()) / a[k, k]
                v = v / max(np.abs(v))
                for other in axes:
                    v = v - other * (other * v).sum()
                v = v / (v * v).sum().sqrt()
            values.append((v * (whole @ v)).sum())
            axes.append(v)
        return np.array(values, float), np.array(axes, float).reshape(-1, d)


@dataclass(frozen=True)
class Whitening:
    """A fitted change of axes: centre and axes of integer vectors.

    n: distinct vectors; sums: their sum; axes: unit eigenvectors by falling
    variance, as rows; variances: along each axis; total: over all axes.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - S, exactly."""
        if x.size and max(int(x.max()), -int(x.min())) * self.n + max(map(abs, self.sums), default=0) >= 1 << 62:
            return x.astype(object) * self.n - self.sums
        return x * self.n - self.sums.astype(np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Centred rows along each axis, with unit variance."""
        return (self.deviations(x) / self.n).astype(float) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def squared_distances(self, x: np.ndarray) -> pa.Array:
        """Sum of the squared deviations of each row, exactly, as decimals."""
        off = self.deviations(x)
        if off.dtype != object and off.size and int(np.abs(off).max()) ** 2 * off.shape[1] < 1 << 63:
            return pa.array((off * off).sum(1)).cast(pa.decimal128(38, 0), safe=False)
        off = off.astype(object)
        return pa.array([Decimal(int(t)) for t in (off * off).sum(1)] if off.shape[1] else [Decimal(0)] * len(off), pa.decimal128(38, 0))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """Axes of the distinct vectors in the column x, and how far the whitened ones are from unit covariance.

    The second value is the largest absolute entry of their measured covariance
    minus the identity. Axes without variance are left out, so there may be
    fewer than asked for, or none. Vectors shorter than the longest one count
    as filled with zeros.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    sums = _products(distinct, width)
    n = int(sums[0, 0])
    scatter = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    trace = int(np.trace(scatter)) if width and n else 0
    if not trace:
        return Whitening(n, np.array(sums[0, 1:], object), np.zeros((0, len(scatter))), np.zeros(0), 0.0), 0.0
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    values, axes = principal_axes(scatter, roots)
    found = Whitening(n, sums[0, 1:], axes, values / n / n, trace / n / n)
    moments = _products(distinct, width, found.project) / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return found, float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """The rows with deviation, the exact sum of (n * x - S)**2, and whitened, the value along each axis.

    Needs the column x of `fixed_point`; columns called deviation or whitened are replaced.
    """

    def apply(vectors: pa.Array) -> pa.Array:
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        x, count = matrix(vectors, len(fitted.sums)), len(fitted.variances)
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * count), pa.array(fitted.project(x).ravel()))
        return pa.StructArray.from_arrays([fitted.squared_distances(x), values], names=["deviation", "whitened"])

    made = F.arrow_udf(apply, "deviation decimal(38,0), whitened array<double>")("x")
    return rows.drop("deviation", "whitened").withColumn("_made", made).select("*", "_made.*").drop("_made")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding along the first components of the table; a row for each of both.

    deviation is NULL where it passes the range of a long. Repeated rows stay,
    though the fit counts each distinct vector once. Nothing is returned where
    all vectors are equal.
    """
    rows = stored(fixed_point(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).select("vec_id", "x"), "integer-vectors")
    fitted, error = fit(rows)
    share = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]) if fitted.total else F.array().cast("array<double>")
    each = whiten(rows, fitted).select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
