"""Whitened principal components of embeddings, by exact linear algebra.

Entries are scaled to whole numbers, so the scatter of all vectors is a matrix of
exact integers. Its characteristic polynomial is found modulo many primes (one
Hessenberg reduction each, spread over the cluster) and put together by Chinese
remaindering. All roots of that polynomial are real, so the sign changes of its
shifted coefficients count the roots above any point; bisection isolates and
refines the largest ones to far below double precision. Inverse iteration in long
decimal arithmetic then gives each root's vector.

Only sums over all vectors reach the driver: a matrix as large as the dimension
squared, however many vectors there are.

Defined results: vectors that are NULL, empty or hold a NULL or non-finite entry
are left out. Where lengths differ, those of the most frequent length are used
(the longer at a tie). Repeated rows count each time. A direction without
variance has a NULL ``whitened`` and explains 0. An empty table, or one without a
usable vector, gives no rows. Other columns are not read. Entries beyond 2^43 in
size count as that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm.storage import saved

SCALE = 1024
LIMIT = 2.0**53
ROOT_BITS = 128  # binary places to which roots are found
DIGITS = 120  # decimal digits of the inverse iteration
MOMENTS = "size int, i int, j int, total decimal(38,0)"


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled entries of the usable vectors, one matrix for each length."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        entries = values[starts[rows][:, None] + np.arange(size)]
        fine = np.isfinite(entries).all(axis=1)
        yield rows[fine], np.clip(np.floor(SCALE * entries[fine]), -LIMIT, LIMIT)


def exact_products(entries: np.ndarray) -> np.ndarray:
    """``entries.T @ entries`` for whole numbers, as exact integers."""
    total = np.zeros((entries.shape[1],) * 2, object)
    for at in range(0, len(entries), 256):
        part = entries[at:at + 256]
        if len(part) * np.abs(part).max() ** 2 < LIMIT:
            total += (part.T @ part).astype(np.int64).astype(object)
        else:
            whole = part.astype(np.int64).astype(object)
            total += whole.T @ whole
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and products of one partition's vectors; -1 stands for the constant 1."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, entries in whole_vectors(batch.column(0)):
            if len(entries):
                ones = np.hstack([np.ones((len(entries), 1)), entries])
                found[entries.shape[1]] = found.get(entries.shape[1], 0) + exact_products(ones)
    for size, products in found.items():
        i, j = np.triu_indices(size + 1)
        columns = [np.full(len(i), size, np.int32), (i - 1).astype(np.int32), (j - 1).astype(np.int32)]
        totals = pa.array([Decimal(int(v)) for v in products[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), totals], names=["size", "i", "j", "total"])


def scatter(vectors: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number of vectors n, their sums S, and n times their products minus S times S."""
    parts = saved(vectors.select(F.col(vector_col)).mapInArrow(_moments, MOMENTS), "vector-moments")
    totals = parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    most = totals.where("i = -1 AND j = -1").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    products = np.zeros((most["size"] + 1,) * 2, object)
    for row in totals.where(F.col("size") == most["size"]).collect():
        products[row["i"] + 1, row["j"] + 1] = products[row["j"] + 1, row["i"] + 1] = int(row["total"])
    n, sums = products[0, 0], products[0, 1:]
    return n, sums, n * products[1:, 1:] - np.outer(sums, sums)


def is_prime(n: int) -> bool:
    """Whether an odd number below 2^32 is prime (Miller-Rabin with bases that decide all of them)."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 7, 61):
        power = pow(base, (n - 1) >> twos, n)
        if power in (1, n - 1):
            continue
        if all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, the constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        swap = [k + filled[0], k]
        h[[k, swap[0]]] = h[swap]
        h[:, [k, swap[0]]] = h[:, swap]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for m in range(1, d + 1):
        weights, chain = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = int(h[i, m - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p
        leading[m] = (np.roll(leading[m - 1], 1) - (weights[:, None] * leading[:m] % p).sum(axis=0)) % p
    return leading[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), the highest power first, for a scatter matrix.

    Its roots are not negative, so their mean bounds every coefficient, and with
    it the number of primes needed.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    mean_bits = math.log2(max(trace, 1) / d + 1)
    bits = max(math.log2(math.comb(d, k)) + k * mean_bits for k in range(d + 1)) + 2
    primes, candidate = [], 2**31 - 1
    while 30.9 * len(primes) < bits:
        if is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(coefficients=[polynomial_modulo(matrix, p) for p in batch["p"].tolist()])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    known = spark.range(len(primes), numPartitions=tasks).select(
        F.get(F.lit(primes), F.col("id").cast("int")).cast("bigint").alias("p")
    ).mapInPandas(reduce, "p bigint, coefficients array<bigint>").collect()
    modulus = math.prod(primes)
    found = [0] * (d + 1)
    for p, residues in known:
        others = modulus // p
        unit = others * pow(others, -1, p)
        found = [total + unit * r for total, r in zip(found, residues)]
    # Signs alternate from the highest power on, so each size is read off without a sign.
    return [(-1) ** k * ((-1) ** k * found[d - k] % modulus) for k in range(d + 1)]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest roots, times 2^ROOT_BITS and rounded up, of a polynomial whose roots are real and not negative."""
    d = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(polynomial)]
    counts: dict[int, int] = {}

    def above(point: int) -> int:
        if point not in counts:
            shifted = list(scaled)
            for stop in range(d, 0, -1):
                for k in range(1, stop + 1):
                    shifted[k] += point * shifted[k - 1]
            signs = [c > 0 for c in shifted if c]
            counts[point] = sum(a != b for a, b in zip(signs, signs[1:]))
        return counts[point]

    def positive(point: int) -> bool | None:
        value = 0
        for c in scaled:
            value = value * point + c
        return None if value == 0 else value > 0

    roots = []
    top = -scaled[1]  # the sum of all roots
    for place in range(1, count + 1):
        low, high = -1, top
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= place else (low, middle)
        while high - low > 1:  # one root is left between them, so the sign tells its side
            middle = (low + high) // 2
            low, high = (low, middle) if positive(middle) in (None, above(high) % 2 == 0) else (middle, high)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row pivots over decimals; a zero pivot counts as a very small one."""
    rows = np.hstack([matrix, right[:, None]])
    d = len(matrix)
    for k in range(d):
        best = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, best]] = rows[[best, k]]
        rows[k, k] = rows[k, k] or Decimal(10) ** -(DIGITS // 2)
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    solution = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        solution[k] = (rows[k, d] - (rows[k, k + 1:d] * solution[k + 1:]).sum()) / rows[k, k]
    return solution


def root_vectors(matrix: np.ndarray, roots: list[Decimal]) -> list[np.ndarray]:
    """A unit vector for each root, at right angles to those before it (also where roots are equal)."""
    exact = np.vectorize(Decimal, otypes=[object])(matrix)
    found: list[np.ndarray] = []
    for place, root in enumerate(roots):
        vector = np.array([Decimal(1 + (k * k + 3 * place * k) % 7) for k in range(len(matrix))], object)
        for _ in range(2):
            vector = _solve(exact - root * np.eye(len(matrix), dtype=int).astype(object), vector)
            vector = vector / max(abs(v) for v in vector)
            for other in found:
                vector = vector - (vector * other).sum() * other
            vector = vector / (vector * vector).sum().sqrt()
        found.append(vector)
    return found


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, the strongest component first.

    Returns the id, ``component``, ``n`` (vectors used), ``deviation`` (squared
    distance from the mean times n squared, exact; NULL beyond 64 bits),
    ``whitened`` (the centred vector along the component, over its standard
    deviation), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity at most).
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    fitted = scatter(vectors, vector_col)
    if fitted is None:
        return spark.createDataFrame([], schema)
    n, sums, spread = fitted
    size, trace = len(sums), int(np.trace(spread))
    kept = min(components, size)
    with localcontext() as context:
        context.prec = DIGITS
        roots = [Decimal(r) / 2**ROOT_BITS for r in largest_roots(characteristic_polynomial(spark, spread), kept)]
        # A root within the precision of zero is zero: there the vectors do not vary.
        roots = [r for r in roots if r > Decimal(2) ** (1 - ROOT_BITS)]
        weights = np.array([v / r.sqrt() for v, r in zip(root_vectors(spread, roots), roots)], dtype=object)
        weights = weights.reshape(-1, size).astype(float)
        applied = np.vectorize(Decimal, otypes=[object])(weights) if len(roots) else np.zeros((0, size), object)
        off = applied @ np.vectorize(Decimal, otypes=[object])(spread) @ applied.T - np.eye(len(roots), dtype=int).astype(object)
        error = float(max((abs(x) for x in off.flat), default=0))
        explained = [float(r / trace) for r in roots] + [0.0] * (kept - len(roots))
    base = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n / n for s in sums])
    wrapped = np.array([int(s) % 2**64 for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, entries in whole_vectors(batch.column(1)):
                if entries.shape[1] != size:
                    continue
                whole = entries.astype(np.int64)
                centred = (whole - base) - rest
                # Sums wrap around at 64 bits, which leaves every result below that bound exact.
                deviation = ((whole * np.int64(n) - wrapped) ** 2).sum(axis=1)
                large = (centred**2).sum(axis=1) * float(n) ** 2 >= 2.0**63 * (1 - 1e-9)
                along = np.full((len(rows), kept), np.nan)
                along[:, :len(roots)] = centred @ weights.T * n
                m = len(rows) * kept
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(rows, kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(m, n, np.int64)),
                    pa.array(np.repeat(deviation, kept), mask=np.repeat(large, kept)),
                    pa.array(along.reshape(-1), from_pandas=True),
                    pa.array(np.tile(np.array(explained), len(rows))),
                    pa.array(np.full(m, error)),
                ], names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(id_col), F.col(vector_col)).mapInArrow(project, schema)
