"""Whitening of embeddings along components that are right to the last digit.

Components are scaled to integers, so the scatter matrix of the whole table is a sum of integers and exact.
Its characteristic polynomial is found modulo many primes (each by reduction to Hessenberg form, the primes
spread over Spark's tasks) and put together by Chinese remaindering. All its roots are real, so the
number of roots above a point is the number of sign changes of the polynomial shifted to that point.
This isolates the largest roots, also equal ones, and bisection gives them to any precision. Each component
then spans the null space of ``scatter - root``, found by inverse iteration in long fixed-point numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.vectors import common_length, is_whole, matrix, scaled

SCALE = 1024
# Integers are summed as digits of this many bits: products of digits add up exactly in 64-bit floats.
DIGIT_BITS = 16
ROOT_BITS = 128
SOLVE_BITS = 384


def _digits(values: np.ndarray) -> list[np.ndarray]:
    """``values`` as signed digits of 16 bits, lowest first, each as floats."""
    digits = []
    while len(digits) == 0 or values.any():
        low = (values + (1 << DIGIT_BITS - 1) & (1 << DIGIT_BITS) - 1) - (1 << DIGIT_BITS - 1)
        digits.append(low.astype(np.float64))
        values = values - low >> DIGIT_BITS
    return digits


def integer_moments(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many rows the column ``embedding`` has, the sum of each scaled entry, and of all products of two.

    The sums are Python integers. The driver gets one number for each pair of dimensions and digit.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            whole = scaled(matrix(batch.column(0), length), SCALE)
            for at in range(0, len(whole), 8192):
                digits = _digits(np.insert(whole[at : at + 8192], 0, 1, axis=1))
                for p, left in enumerate(digits):
                    for q, right in enumerate(digits):
                        sums[p + q] = sums.get(p + q, 0) + (left.T @ right).astype(np.int64)
        i, j = np.triu_indices(length + 1)
        for digit, total in sums.items():
            columns = [i, j, np.full(len(i), digit), total[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["i", "j", "digit", "total"])

    parts = vectors.select("embedding").mapInArrow(moments, "i long, j long, digit long, total long")
    table = np.zeros((length + 1, length + 1), object)
    for row in parts.groupBy("i", "j", "digit").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        table[row["i"], row["j"]] += int(row["total"]) << DIGIT_BITS * row["digit"]
    table = np.triu(table) + np.triu(table, 1).T
    return table[0, 0], table[0, 1:], table[1:, 1:]


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes under ``limit``, as many as it takes for their product to pass ``product``."""
    divisors = np.arange(3, int(limit**0.5) + 2, 2)
    found, total, candidate = [], 1, limit - 1 | 1
    while total <= product:
        candidate -= 2
        if (candidate % divisors).all():
            found.append(candidate)
            total *= candidate
    return found


def characteristic_modulo(scatter: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - scatter)`` modulo ``prime``, the constant first."""
    n = len(scatter)
    h = (scatter % prime).astype(np.int64)
    for k in range(1, n - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + int(rows[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % prime).sum(axis=1)) % prime
    # The polynomial of each leading block follows from those of the smaller blocks.
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(1, n + 1):
        weights, below = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = h[i, m - 1] * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        blocks[m, 1:] = blocks[m - 1, :-1]
        blocks[m] = (blocks[m] - (weights[:, None] * blocks[:m] % prime).sum(axis=0)) % prime
    return blocks[n]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact integer coefficients of ``det(x - scatter)``, the constant first."""
    largest = max(int(abs(row).sum()) for row in scatter)
    primes = primes_below(1 << 31, 2 * (1 + largest) ** len(scatter))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"prime": [prime], "residues": [characteristic_modulo(scatter, prime)]})

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    total, product = np.zeros(len(scatter) + 1, object), 1
    for row in dealt.mapInArrow(residues, "prime long, residues array<long>").collect():
        prime = row["prime"]
        total = total + product * ((np.array(row["residues"], object) - total) * pow(product, -1, prime) % prime)
        product *= prime
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def _roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots (equal ones each counted) lie above ``point / 2**bits``, if all are real."""
    degree = len(polynomial) - 1
    row = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    for k in range(degree):
        for i in range(degree - 1, k - 1, -1):
            row[i] += point * row[i + 1]
    signs = [c > 0 for c in row if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int, bits: int) -> int:
    """The polynomial at ``point / 2**bits``, times a power of two."""
    value = 0
    for k, c in enumerate(reversed(polynomial)):
        value = value * point + (c << bits * k)
    return value


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots below ``limit``, falling, each as ``(number, bits)``:
    the root lies within 1 of ``number``, in units of ``2**-bits``."""
    roots: list[tuple[int, int]] = []
    positive = _roots_above(polynomial, 0, 0)
    # Each entry: roots above high, above low, and the two ends in units of 2**-bits.
    open_ranges = [(0, positive, 0, limit, 0)]
    while open_ranges and len(roots) < count:
        above, upto, low, high, bits = open_ranges.pop()
        if above == upto:
            continue
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        if low.bit_length() > ROOT_BITS:
            roots += [(low, bits)] * (upto - above)
            continue
        if upto - above == 1 and (at_low := _value(polynomial, low, bits)) and (at_high := _value(polynomial, high, bits)) and (at_low > 0) != (at_high > 0):
            shift = max(0, ROOT_BITS + 1 - max(1, low).bit_length())
            low, high, bits = low << shift, high << shift, bits + shift
            while high - low > 1:
                middle = low + high >> 1
                value = _value(polynomial, middle, bits)
                low, high = (middle, high) if (value > 0) == (at_low > 0) else (low, middle)
            roots.append((low, bits))
            continue
        middle = low + high >> 1
        split = _roots_above(polynomial, middle, bits)
        open_ranges += [(split, upto, low, middle, bits), (above, split, middle, high, bits)]
    return roots[:count]


def _unit(vector: np.ndarray) -> np.ndarray:
    """A fixed-point vector scaled to length 1."""
    length = math.isqrt(int((vector * vector).sum()))
    return (vector << SOLVE_BITS) // length


def null_vector(scatter: np.ndarray, root: tuple[int, int], found: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector of the null space of ``scatter - root`` at right angles to those ``found`` before."""
    n, (number, bits) = len(scatter), root
    left = scatter << SOLVE_BITS
    left[np.arange(n), np.arange(n)] -= (number << SOLVE_BITS) >> bits
    vector = np.array([int(x) for x in np.random.default_rng(seed).integers(-(2**30), 2**30, n)], object) << SOLVE_BITS
    for _ in range(2):
        rows = np.concatenate([left, vector[:, None]], axis=1)
        for k in range(n):
            pivot = k + int(np.argmax(abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1
            factor = (rows[k + 1 :, k] << SOLVE_BITS) // rows[k, k]
            rows[k + 1 :, k:] -= factor[:, None] * rows[k, k:] >> SOLVE_BITS
        solved = np.zeros(n, object)
        for k in range(n - 1, -1, -1):
            known = int((rows[k, k + 1 : n] * solved[k + 1 :]).sum()) >> SOLVE_BITS
            solved[k] = ((int(rows[k, n]) - known) << SOLVE_BITS) // rows[k, k]
        vector = _unit(solved)
        for other in found:
            vector = vector - (other * (int((vector * other).sum()) >> SOLVE_BITS) >> SOLVE_BITS)
        vector = _unit(vector)
    return vector


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of an integer matrix without negative ones, and their unit vectors.

    Values are fractions of the trace, falling; vectors are the columns of the second array.
    """
    trace = int(np.trace(scatter))
    if not trace:
        return np.zeros(0), np.zeros((len(scatter), 0))
    roots = largest_roots(characteristic_polynomial(spark, scatter), count, trace + 1)
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        found.append(null_vector(scatter, root, found, k))
    shares = [number / (trace << bits) for number, bits in roots]
    return np.array(shares), np.array([[int(x) / (1 << SOLVE_BITS) for x in v] for v in found]).T


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The column ``embedding`` of all ``vectors`` projected on its ``components`` strongest directions.

    Entries are scaled to ``floor(1024 * entry)``; mean and covariance are those of all rows taken. Returns
    one row for each vector with ``vec_id``, ``n`` (rows taken), ``deviation`` (the squared distance from
    the mean, times ``n`` squared: an exact integer, null beyond 64 bits) and ``whitened`` (one number
    for each direction), and the same arrays in every row: ``explained`` (each direction's share of the
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    Rows take no part if the vector is null or empty, holds nulls or non-finite entries, or is not as long as most
    are. Directions without variance are left out, so equal vectors, and a single one, have none. Repeated
    rows count as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.select("vec_id", "embedding").where(is_whole("embedding"))
    length = common_length(usable, "embedding")
    schema = f"vec_id {kind}, n long, deviation long, whitened array<double>"
    if not length:
        return spark.createDataFrame([], f"{schema}, explained array<double>, identity_error double")
    usable = usable.where(F.size("embedding") == length)
    n, sums, products = integer_moments(usable, length)
    scatter = n * products - np.outer(sums, sums)
    shares, directions = principal_components(spark, scatter, components)
    # Deviations are n times too large, and so is their spread.
    factors = directions / np.sqrt(shares * float(np.trace(scatter)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = scaled(matrix(batch.column("embedding"), length), SCALE)
            reach = n * int(np.abs(whole).max(initial=0)) + int(abs(sums).max())
            exact = np.int64 if reach**2 * length < 2**63 else object
            away = whole.astype(exact) * n - sums.astype(exact)
            squares = (away * away).sum(axis=1)
            columns = {
                "vec_id": batch.column("vec_id"),
                "n": pa.array(np.full(len(whole), n)),
                "deviation": pa.array([x if x < 2**63 else None for x in squares.tolist()], pa.int64()),
                "whitened": pa.array(list(away.astype(np.float64) @ factors), pa.list_(pa.float64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    projected = usable.mapInArrow(project, schema)
    pairs = [(i, j) for i in range(len(shares)) for j in range(i + 1)]
    spreads = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    error = projected.agg(F.array(*spreads).alias("errors")).select(F.array_max("errors")).first()[0] if pairs else None
    return projected.withColumns(
        {"explained": F.lit(shares.tolist()).cast("array<double>"), "identity_error": F.lit(error).cast("double")}
    )
