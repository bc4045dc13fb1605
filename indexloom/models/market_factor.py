"""The common market factor: the first principal component of standardised returns.

With ``Z`` the index-by-day matrix, the loadings are the leading eigenvector of ``Z Z'``, which has
an entry for every pair of indexes. The Gram matrix ``Z' Z`` has the same leading eigenvalue but only
an entry for every pair of days, and it is a sum over indexes. Tasks therefore aggregate this smaller
matrix, and each index's loading is its projection onto the resulting day weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.comovement import YEAR_DAYS
from indexloom.operators.packing import Points, map_packed

_SCHEMA = "index_id bigint, loading double, explained_share double"


def market_factor_loadings(trailing_returns: DataFrame) -> DataFrame:
    """Compute each non-constant index's factor loading from the output of ``trailing_year_returns``.

    The loadings have unit norm and a positive sum. ``explained_share`` is the factor's explained
    variance ratio.
    """
    has_variance = F.array_min("values") < F.array_max("values")
    packed = trailing_returns.where(has_variance)
    gram, column_sums = _gram_matrix_and_sums(packed)
    if not gram.any():
        return trailing_returns.sparkSession.createDataFrame([], _SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    weights = -weights if column_sums @ weights < 0 else weights
    explained_share = eigenvalues[-1] / np.trace(gram)

    def compute_loadings(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "index_id": batch["index_id"],
            "loading": pa.array(_standardise(batch) @ weights),
            "explained_share": pa.array(np.full(batch.num_rows, explained_share)),
        }

    return map_packed(packed, compute_loadings, _SCHEMA)


def _standardise(batch: pa.RecordBatch) -> np.ndarray:
    values = Points.unpack(batch).on_calendar(YEAR_DAYS)
    centred = values - np.nanmean(values, axis=1, keepdims=True)
    return np.nan_to_num(centred / np.nanstd(values, axis=1, ddof=1, keepdims=True))


def _gram_matrix_and_sums(packed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z' Z`` and the column sums of ``Z``. Their size depends only on ``YEAR_DAYS``."""
    shape = (YEAR_DAYS + 1, YEAR_DAYS)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for z in map(_standardise, batches):
            sums += np.vstack([z.T @ z, z.sum(axis=0)])
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "value": sums.flat[flat_indices]})

    partial_sums = packed.mapInArrow(aggregate_partition, "cell bigint, value double")
    entries = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(shape)
    sums.flat[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return sums[:-1], sums[-1]
