"""Whitening of embeddings by the exact eigenvalues of their covariance.

Entries become integers, floor(1024 c), so sums over any number of vectors are exact
and do not depend on their order.  (A constant added to all entries changes no
result.)  With n vectors and the sums S, the scatter n * sum(x x') - S S' is an integer
matrix, n^2 times the covariance.

1. Each task adds up the products of its vectors; Spark adds up the tasks.
2. The characteristic polynomial of the scatter is computed modulo many
   primes, each by a reduction to Hessenberg form, spread over the cluster, and
   put together by the Chinese remainder theorem.
3. All its roots are real, so the sign changes of the shifted polynomial
   count the roots above a point exactly.  Bisection isolates the largest ones.
4. Solving (scatter - root) v = b in 80-digit arithmetic gives the null space, the component.

The driver holds one matrix of dimension x dimension, whatever the number of vectors.

Vectors that are null, empty or hold a null, NaN or infinite entry are left out, and
so are those of another length than the most common one (of equally common ones, the
longest).  Entries beyond 2^62 / 1024 count as that.  Repeated ids are separate vectors.  A
component without variance has the coordinate 0 for every vector.  Of equal eigenvalues any
orthogonal components may come out, the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate
from math import prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.sources.tables import materialize, table_path

SCALE = 1024
LARGEST = 1 << 62
COMPONENTS = 8
DIGITS = 80
# Roots are known to this many bits below the trace.
ROOT_BITS = 160
# Exact sums travel as two numbers, split at this bit, so that a decimal holds them over any number of tasks.
SPLIT_BITS = 60


@dataclass(frozen=True)
class Model:
    """What whitens a vector: the number of vectors fitted on, their sums, and the components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one row each
    variances: list[float]
    explained: list[float]


def integer_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Usable vectors of a list column: their rows, their lengths, and all their entries as integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    usable = lengths > 0
    usable[owner[~np.isfinite(entries)]] = False
    kept = entries[usable[owner]]
    whole = np.clip(np.floor(np.clip(kept, -LARGEST, LARGEST) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    rows = np.flatnonzero(usable)
    return rows, lengths[rows], whole


def _products(x: np.ndarray) -> np.ndarray:
    """x' x, exactly: in doubles where no sum can reach 2^53, else in Python's integers."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < 1 << 53:
        exact = x.astype(np.float64)
        return (exact.T @ exact).astype(np.int64).astype(object)
    exact = x.astype(object)
    return exact.T @ exact


def product_sums(vectors: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """The number of usable vectors, their sums, and the sums of products of their entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            _, lengths, entries = integer_vectors(batch.column(0))
            owner = np.repeat(lengths, lengths)
            for d in np.unique(lengths).tolist():
                x = entries[owner == d].reshape(-1, d)
                one = np.ones((len(x), 1), np.int64)  # its products are the count and the sums
                held[d] = held.get(d, 0) + _products(np.hstack([one, x]))
        for d, total in held.items():
            i, j = np.triu_indices(d + 1)
            high, low = total[i, j] >> SPLIT_BITS, total[i, j] & ((1 << SPLIT_BITS) - 1)
            numbers = [pa.array(map(Decimal, x), pa.decimal128(38, 0)) for x in (high, low)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), d), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), *numbers],
                ["d", "i", "j", "high", "low"],
            )

    schema = "d int, i int, j int, high decimal(38,0), low decimal(38,0)"
    sums = materialize(
        vectors.select(column).mapInArrow(run, schema).groupBy("d", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    )
    most = sums.where("i = 0 and j = 0").orderBy(F.desc("high"), F.desc("low"), F.desc("d")).first()
    if most is None:
        return 0, [], np.zeros((0, 0), object)
    total = np.zeros((most.d + 1, most.d + 1), object)
    for row in sums.where(F.col("d") == most.d).collect():
        total[row.i, row.j] = total[row.j, row.i] = (int(row.high) << SPLIT_BITS) + int(row.low)
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]


# --- the characteristic polynomial -----------------------------------------------------


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide it for every n below 3.2e9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(product_above: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds a bound."""
    found, reached, n = [], 1, (1 << 31) - 1
    while reached <= product_above:
        if _is_prime(n):
            found.append(n)
            reached *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """det(x - matrix) modulo a prime below 2^31, lowest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    # Hessenberg form: clear every column below its subdiagonal, by similar matrices.
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if below[0]:
            swap = [k, k + below[0]]
            h[swap] = h[swap[::-1]]
            h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(1)) % p
    # The polynomials of the leading blocks, each from those before it.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        leading[k + 1, 1:] = leading[k, :-1]
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % p
            path = path * int(h[i, i - 1]) % p if i else path
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """det(x - matrix) of a positive semidefinite integer matrix, lowest power first.

    Its coefficients alternate in sign, and their sizes add up to (1 + trace / d)^d at most.
    """
    d = len(matrix)
    primes = _primes((int(np.trace(matrix)) // d + 2) ** d)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column(0).to_pylist():
                rest = polynomial_modulo(matrix, primes[place])
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([rest.tolist()], pa.list_(pa.int64()))], ["place", "rest"])

    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "place bigint, rest array<bigint>").collect()
    product = prod(primes)
    sizes = [0] * (d + 1)
    for place, rest in rests:
        p = primes[place]
        unit = product // p * pow(product // p, -1, p)
        for power, value in enumerate(rest):
            sizes[power] += unit * (value if (d - power) % 2 == 0 else -value)
    return [size % product * (-1) ** (d - power) for power, size in enumerate(sizes)]


def largest_roots(polynomial: list[int], count: int, unit_bits: int) -> list[int]:
    """The ``count`` largest roots of a polynomial with real roots >= 0, to one unit of 2^-unit_bits.

    Repeated roots are listed as often as they occur.
    """
    d = len(polynomial) - 1
    scaled = [c << unit_bits * (d - power) for power, c in enumerate(polynomial)][::-1]  # highest power first
    known: dict[int, int] = {}

    def above(point: int) -> int:
        """How many roots lie above a point: the sign changes of the polynomial moved there."""
        if point not in known:
            # x = point * (1 + y), so that the move takes additions alone.
            moved = [c * point ** (d - i) for i, c in enumerate(scaled)]
            for end in range(d + 1, 0, -1):
                moved[:end] = accumulate(moved[:end])
            signs = [c > 0 for c in moved if c]
            known[point] = sum(a != b for a, b in zip(signs, signs[1:]))
        return known[point]

    def positive(point: int) -> bool:
        value = 0
        for c in scaled:
            value = value * point + c
        return value > 0

    top = abs(scaled[1]) + 1  # beyond the sum of all roots
    roots = []
    for k in range(1, count + 1):
        if above(1) < k:
            roots.append(0)
            continue
        low = max(point for point, n in known.items() if n >= k)
        high = min((point for point, n in known.items() if n < k), default=top)
        while high - low > 1 and not (above(low) == k and above(high) == k - 1):
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        # If the two are still apart, one root lies between them, and the sign tells where.
        sign = positive(high)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if positive(middle) == sign else (middle, high)
        roots.append(low)
    return roots


# --- components ---------------------------------------------------------------------------


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with pivots, in the precision of the entries; a vanished pivot counts as the smallest one."""
    a, d = np.hstack([matrix, right[:, None]]), len(matrix)
    least = max(abs(x) for x in matrix.flat) * Decimal(10) ** -DIGITS or Decimal(1)
    for k in range(d):
        pivot = k + int(np.argmax([abs(x) for x in a[k:, k]]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or least
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = (a[k, d] - (a[k, k + 1 : d] * x[k + 1 :]).sum()) / a[k, k]
    return x


def null_vectors(matrix: np.ndarray, roots: list[int], unit_bits: int) -> np.ndarray:
    """One unit eigenvector per root, orthogonal to each other, as rows of doubles."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        for k, root in enumerate(roots):
            shifted = exact.copy()
            np.fill_diagonal(shifted, exact.diagonal() - (Decimal(root) + Decimal("0.5")) / (1 << unit_bits))
            v = np.array([Decimal(int(x)) for x in np.random.default_rng(k).integers(1, 1000, len(matrix))], object)
            for _ in range(2):
                v = _solve(shifted, v)
                v = v / max(abs(x) for x in v)
                for _ in range(2):
                    for u in found:
                        v = v - (u * v).sum() * u
                    v = v / (v * v).sum().sqrt()
            found.append(v if max(v, key=abs) > 0 else -v)
    return np.array(found, np.float64)


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Model:
    """The whitening of all usable vectors of a column."""
    n, sums, products = product_sums(vectors, column)
    d = len(sums)
    count = min(components, d)
    if not n:
        return Model(0, [], np.zeros((0, 0)), [], [])
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    trace = int(np.trace(scatter))
    if not trace:
        return Model(n, sums, np.eye(count, d), [0.0] * count, [0.0] * count)
    bits = max(1, ROOT_BITS - trace.bit_length())
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count, bits)
    return Model(
        n,
        sums,
        null_vectors(scatter, roots, bits),
        [root / (n * n << bits) for root in roots],
        [root / (trace << bits) for root in roots],
    )


def whitened(vectors: DataFrame, model: Model, column: str = "embedding") -> DataFrame:
    """(vec_id, deviation, whitened) for every usable vector of ``vectors``.

    ``deviation`` is the exact squared distance of n times the vector from the
    sums, null where a bigint can't hold it; ``whitened`` has one coordinate per component.
    """
    n, d, sums = model.n, len(model.sums), np.array(model.sums, object)
    scales = np.array([1 / sqrt(e) if e else 0.0 for e in model.variances])
    narrow = max((abs(s) for s in model.sums), default=0) < 1 << 61

    def distances(x: np.ndarray) -> tuple[np.ndarray, list]:
        if narrow and int(np.abs(x).max(initial=0)) * n < 1 << 61:
            centred = n * x - sums.astype(np.int64)
            if d * int(np.abs(centred).max(initial=0)) ** 2 < 1 << 63:
                return centred / n, (centred * centred).sum(1)
        centred = n * x.astype(object) - sums
        squares = (centred * centred).sum(1)
        return (centred / n).astype(np.float64), [s if s < 1 << 63 else None for s in squares]

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, lengths, entries = integer_vectors(batch.column(1))
            x = entries[np.repeat(lengths == d, lengths)].reshape(-1, d or 1)
            centred, squares = distances(x) if len(x) else (x.reshape(0, d), [])
            flat = (centred @ model.components.T * scales).reshape(-1)
            width = len(scales)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(flat, pa.float64()))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[lengths == d])), pa.array(squares, pa.int64()), lists], ["vec_id", "deviation", "whitened"]
            )

        return work

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return map_rows(vectors.select("vec_id", column), make, f"vec_id {kind}, deviation bigint, whitened array<double>")


def identity_error(rows: DataFrame, model: Model) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference.

    Components without variance do not count.
    """
    used = [i for i, e in enumerate(model.variances) if e]
    if not used:
        return 0.0
    w = [F.col("whitened")[i] for i in used]
    pairs = [(a, b) for a in range(len(used)) for b in range(a + 1)]
    means = rows.agg(*[F.avg(x) for x in w]).first()
    found = rows.agg(*[F.avg((w[a] - means[a]) * (w[b] - means[b])) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened coordinates of every vector of ``embeddings``, one row each."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    model = fit(vectors)
    rows = materialize(whitened(vectors, model))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )
