"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

Uses the concentration steps of Rousseeuw and Van Driessen (1999): select the points nearest to the
current estimate, refit on them, and repeat while the determinant decreases. All groups are fitted
together, each from two deterministic initial estimates. A floor is added to the variances, as in
the regularised estimator of Boudt et al. (2020), so the matrix stays invertible when a dimension
is nearly constant.

Each step runs two aggregations, both partially aggregated before the shuffle. Estimates stay in a
DataFrame, so the number of groups is unbounded, and joins are salted to handle large groups.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.llm.frames import save
from indexloom.operators.skew import ROWS_PER_KEY, with_salt

SUPPORT_FRACTION = 0.6
TOLERANCE = 0.01
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
_SEARCH_KEYS = ["group", "start"]


def estimate(
    points: DataFrame,
    min_stddevs: Sequence[float],
    *,
    support: float = SUPPORT_FRACTION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the MCD estimate for each ``group``.

    Args:
        points: non-null ``group`` and ``point`` (array) columns. Scanned twice.
        min_stddevs: the minimum standard deviation of each dimension.
        support: the fraction of each group used to fit its estimate. The cutoff comes from a
            quantile sketch over all points, with a rank error of at most 1/10,000 of the group.
        tolerance: a search converges when a step reduces the log determinant by less than this.

    Returns:
        One row per ``group`` with ``size``, ``centre``, ``precision`` (the flattened inverse
        covariance matrix) and ``log_det``.
    """
    load_factor = F.count("*") / ROWS_PER_KEY
    points = save(with_salt(points, ["group"], load_factor, spread_by=points.columns))
    active_estimates = save(_initial_estimates(points, min_stddevs))
    converged_estimates = []
    while True:
        updated_estimates = save(
            _concentration_step(points, active_estimates, min_stddevs, support)
        )
        is_improving = F.col("log_det") < F.col("log_det_before") - tolerance
        converged_estimates.append(updated_estimates.where(~is_improving))
        active_estimates = updated_estimates.where(is_improving)
        if not active_estimates.count():
            break
    best = F.min(F.struct("log_det", "start", "size", "centre", "precision")).alias(
        "best"
    )
    candidates = reduce(DataFrame.unionByName, converged_estimates)
    return save(
        candidates.groupBy("group").agg(best).select("group", "best.*").drop("start")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_tail(value: float, degrees: int) -> float:
    """Return the probability that a chi-square variable exceeds a positive ``value``."""
    half = value / 2
    shapes = (degrees / 2 - step for step in range(degrees // 2))
    terms = (
        math.exp((shape - 1) * math.log(half) - half - math.lgamma(shape))
        for shape in shapes
    )
    return sum(terms) + (math.erfc(math.sqrt(half)) if degrees % 2 else 0)


def chi_square_critical_value(alpha: float, degrees: int) -> float:
    """Return the value that a chi-square variable exceeds with probability ``alpha``."""
    low, high = 0.0, 2000.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_tail(middle, degrees) > alpha
            else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build two initial estimates per group: median with IQR, and mean with covariance."""
    axes = range(len(min_stddevs))
    quartiles = _array_expr(
        f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 200)" for i in axes
    )
    summary = points.groupBy("group").agg(
        F.count("*").alias("size"),
        F.max("parts").alias("parts"),
        quartiles.alias("quartiles"),
        *_moment_aggregates(len(min_stddevs)),
    )
    robust_estimate = F.struct(
        _array_expr(f"quartiles[{i}][1]" for i in axes).alias("centre"),
        _array_expr(
            (
                f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}D, 2)"
                if i == j
                else "0D"
            )
            for i, j in product(axes, axes)
        ).alias("covariance"),
    )
    exploded_estimates = F.posexplode(
        F.array(robust_estimate, F.struct("centre", "covariance"))
    ).alias("start", "first")
    return _invert_covariance(
        summary.select("group", "size", "parts", exploded_estimates).select(
            *_SEARCH_KEYS, "size", "parts", "first.*"
        ),
        min_stddevs,
        scale=1.0,
    )


def _concentration_step(
    points: DataFrame,
    active_estimates: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of points nearest to it."""
    dimensions = len(min_stddevs)

    def with_distances(estimates: DataFrame) -> DataFrame:
        salted_estimates = estimates.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        joined = points.select("group", "part", "point").join(
            salted_estimates, ["group", "part"]
        )
        return joined.withColumn("distance", squared_mahalanobis_distance(dimensions))

    radius = F.percentile_approx("distance", support).alias("radius")
    estimates_with_radius = save(
        active_estimates.join(
            with_distances(active_estimates).groupBy(*_SEARCH_KEYS).agg(radius),
            _SEARCH_KEYS,
        )
    )
    support_moments = (
        with_distances(estimates_with_radius)
        .where(F.col("distance") <= F.col("radius"))
        .groupBy(
            *_SEARCH_KEYS, "size", "parts", F.col("log_det").alias("log_det_before")
        )
        .agg(*_moment_aggregates(dimensions))
    )
    # Consistency correction: truncating a normal distribution underestimates its covariance.
    retained_variance = 1 - chi_square_tail(
        chi_square_critical_value(1 - support, dimensions), dimensions + 2
    )
    return _invert_covariance(
        support_moments, min_stddevs, scale=support / retained_variance
    )


def _moment_aggregates(dimensions: int) -> list[Column]:
    axes = range(dimensions)
    pairs = (sorted(pair) for pair in product(axes, axes))
    return [
        _array_expr(f"avg(point[{i}])" for i in axes).alias("centre"),
        _array_expr(f"covar_pop(point[{i}], point[{j}])" for i, j in pairs).alias(
            "covariance"
        ),
    ]


def _invert_covariance(
    estimates: DataFrame, min_stddevs: Sequence[float], scale: float
) -> DataFrame:
    """Scale and regularise ``covariance``, then replace it with ``precision`` and ``log_det``."""
    size = len(min_stddevs)
    variance_floor = _array_expr(
        f"{min_stddevs[i] ** 2 * (i == j)}D" for i, j in product(range(size), repeat=2)
    )
    regularised_cov = F.zip_with(
        "covariance", variance_floor, lambda cell, floor: scale * cell + floor
    )

    def eliminate(state: Column, k: Column) -> Column:
        """Apply one pivot step of in-place Gauss-Jordan inversion."""
        matrix = state["cells"]
        pivot = matrix[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            pivot_row_value = (
                F.when(column == k, 1.0).otherwise(matrix[k * size + column]) / pivot
            )
            reduced_value = (
                F.when(column == k, 0.0).otherwise(cell)
                - matrix[row * size + k] * pivot_row_value
            )
            return F.when(row == k, pivot_row_value).otherwise(reduced_value)

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_cell).alias("cells"), log_det.alias("log_det")
        )

    initial_state = F.struct(
        regularised_cov.alias("cells"), F.lit(0.0).alias("log_det")
    )
    inverse = F.aggregate(
        F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate
    )
    return (
        estimates.withColumn("inverse", inverse)
        .withColumns(
            {"precision": F.col("inverse.cells"), "log_det": F.col("inverse.log_det")}
        )
        .drop("covariance", "inverse")
    )


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")
