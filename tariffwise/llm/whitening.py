"""Whitening of embeddings: turn vectors so that their components are uncorrelated and of variance one.

Entries are first put on a grid of whole numbers, so that every sum is exact and no result depends
on how rows are spread over tasks. The covariances come from variances alone, by polarisation:
tasks sum the squares of centred values, for every dimension and for the sum of every two
dimensions, and

    cov(i, j) = (var(i + j) - var(i) - var(j)) / 2

The driver receives one total for each of these, a number that depends on the dimensions only,
and takes the eigenvectors. Vectors that occur several times are fitted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, stored

#: Entries this large or larger can't be squared and summed as exact decimals; they count as infinite.
TOO_LARGE = 2.0**40
#: Components with a smaller part of the variance have none but for rounding errors.
LEAST_PART = 1e-12


def grid_vector(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * entry) + offset of each entry; null for a vector that is null, empty or not finite throughout."""
    entries = F.transform(vector, lambda entry: entry.cast("double"))
    finite = (F.size(entries) > 0) & F.forall(entries, lambda entry: F.abs(entry) < TOO_LARGE)
    return F.when(finite, F.transform(entries, lambda entry: F.floor(entry * scale) + offset))


@dataclass(frozen=True)
class Whitening:
    """What fit_whitening learns. Components are columns, in falling order of their variances.

    identity_error is the largest entry by which the covariance of the fitted vectors, once
    whitened, differs from the identity.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, vector: Column) -> Column:
        """The components of a grid vector, each of variance one over the fitted vectors."""
        centre, rest = self._centre()
        turn = self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def of(vectors: pd.Series) -> pd.Series:
            return pd.Series(list((_matrix(vectors) - centre - rest) @ turn), dtype=object)

        return of(vector)

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and fractions, whose difference to a vector keeps all digits."""
        whole = [s // self.count for s in self.sums]
        return np.array(whole), np.array([(s - w * self.count) / self.count for s, w in zip(self.sums, whole)])


def fit_whitening(vectors: DataFrame, column: str, most_components: int | None = None) -> Whitening | None:
    """Learn a whitening of a column of grid vectors, each different vector counting once.

    Nulls are left out. None if no vector is left. Directions in which the vectors don't vary get
    no component. Vectors of several lengths are an error.
    """
    bound_batches(vectors.sparkSession)
    different = stored(vectors.select(F.col(column).alias("x")).filter("x IS NOT NULL").distinct(), "whitening-vectors")
    lengths = different.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if lengths["most"] is None:
        return None
    if lengths["least"] != lengths["most"]:
        raise ValueError(f"vectors have {lengths['least']} to {lengths['most']} entries")
    count, *sums = _totals(different, lambda x: np.append(len(x), x.sum(axis=0)))
    centre = [s // count for s in sums]
    squares = _totals(different, lambda x: squared_sums(x - np.array(centre)))
    covariance = polarised_covariance(count, [s - c * count for s, c in zip(sums, centre)], squares)
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:most_components]
    order = order[variances[order] > LEAST_PART * np.trace(covariance)]
    explained = variances[order] / max(np.trace(covariance), np.finfo(float).tiny)
    found = Whitening(count, sums, components[:, order], variances[order], explained)
    return replace(found, identity_error=_identity_error(different, found))


def squared_sums(centred: np.ndarray) -> np.ndarray:
    """Sums over rows of each column's squares, then of (column i + column i + gap) squared, by gap."""
    peak = int(np.abs(centred).max())
    if 4 * peak * peak * len(centred) >= 1 << 63:
        centred = centred.astype(object)
    pairs = [((centred[:, :-gap] + centred[:, gap:]) ** 2).sum(axis=0) for gap in range(1, centred.shape[1])]
    return np.concatenate([(centred**2).sum(axis=0), *pairs])


def polarised_covariance(count: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from squared_sums and the sums of the same values, exact but for one division."""
    size = len(sums)
    own = [count * squares[i] - sums[i] ** 2 for i in range(size)]
    matrix, rest = np.diag([v / count**2 for v in own]), iter(squares[size:])
    for gap in range(1, size):
        for i in range(size - gap):
            both = count * next(rest) - (sums[i] + sums[i + gap]) ** 2
            matrix[i, i + gap] = matrix[i + gap, i] = (both - own[i] - own[i + gap]) // 2 / count**2
    return matrix


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals over all rows of what measure gives for a batch of them."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(_matrix(batch["x"])).astype(object) for batch in batches if len(batch))
        if np.ndim(total):
            yield pd.DataFrame({"at": range(len(total)), "total": [str(t) for t in total]})

    parts = vectors.mapInPandas(partial, "at int, total string").groupBy("at")
    return [int(row["total"]) for row in parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()]


def _identity_error(vectors: DataFrame, found: Whitening) -> float:
    size = len(found.variances)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                values = np.stack(batch["w"].to_list())
                total += values.T @ values
        yield pd.DataFrame({"at": range(size * size), "total": total.ravel()})

    products = vectors.select(found.whitened(F.col("x")).alias("w")).mapInPandas(partial, "at int, total double")
    sums = [row["total"] for row in products.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]
    return float(np.abs(np.reshape(sums, (size, size)) / found.count - np.eye(size)).max(initial=0.0))
