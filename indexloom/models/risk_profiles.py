"""Groups of indexes with similar return, volatility and drawdown, by k-means.

The centres start at volatility quantiles rather than at random, so the same warehouse gives the
same groups, and a centre that loses all its indexes restarts at the worst-served one.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from indexloom.runtime import cached, materialize

FEATURES = ("avg_daily_return", "volatility", "max_drawdown_pct")
_SCALED_COLUMNS = tuple(f"_{feature}" for feature in FEATURES)
_VOLATILITY_AXIS = FEATURES.index("volatility")
_MAX_ITERATIONS = 500

Centroid = tuple[float, ...]


def risk_profiles(days: DataFrame, min_returns: int = 50) -> DataFrame:
    """The features of each index with enough ``daily_return`` values and only positive closes."""
    is_usable = (F.count("daily_return") >= min_returns) & (F.min("close") > 0)
    profiles = days.groupBy("index_id").agg(
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
        is_usable.alias("is_usable"),
    )
    return profiles.where("is_usable").drop("is_usable")


def cluster_profiles(
    profiles: DataFrame, groups: int = 4, unsettled: float = 0.005
) -> DataFrame:
    """Add ``cluster_no``, counted from the calmest group, on standardised features.

    Passes go on until at most the share ``unsettled`` of the indexes is nearer to the mean of
    another group than to that of its own. There are fewer groups only with fewer distinct points.
    """
    profiles = materialize(profiles)
    with cached(_standardise(profiles)) as points:
        centres = _fit_kmeans(
            points, _initial_centroids(points, groups), groups, unsettled
        )
    return points.select(
        *profiles.columns, (_nearest_centroid(centres)["group"] + 1).alias("cluster_no")
    )


def _standardise(profiles: DataFrame) -> DataFrame:
    spreads = profiles.agg(
        *[
            F.struct(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            )
            for name in FEATURES
        ]
    ).first()
    return profiles.withColumns(
        {
            axis: (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
            for axis, name, (mean, deviation) in zip(_SCALED_COLUMNS, FEATURES, spreads)
        }
    )


def _initial_centroids(points: DataFrame, groups: int) -> list[Centroid]:
    shares = [(group + 0.5) / groups for group in range(groups)]
    levels = points.approxQuantile(_SCALED_COLUMNS[_VOLATILITY_AXIS], shares, 1e-4) or [
        0.0
    ]
    return [
        tuple(
            level if axis == _VOLATILITY_AXIS else 0.0
            for axis in range(len(_SCALED_COLUMNS))
        )
        for level in sorted(set(levels))
    ]


def _nearest_centroid(centres: list[Centroid]) -> Column:
    """The squared ``distance`` to the nearest centre, and that centre's position as ``group``.

    Ties go to the smaller centre, so reordering the centres renumbers the groups but keeps them.
    """

    def measure(centre: Column, position: Column) -> Column:
        distance = sum(
            (F.col(axis) - centre[at]) ** 2 for at, axis in enumerate(_SCALED_COLUMNS)
        )
        return F.struct(distance.alias("distance"), centre, position.alias("group"))

    # As one literal, new centres need no new generated code.
    table = F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")
    return F.array_min(F.transform(table, measure))


def _compute_cluster_stats(
    points: DataFrame, centres: list[Centroid], previous: list[Centroid]
) -> list[Row]:
    """The groups that the centres make, calmest first.

    Each has its ``mean``, its ``size``, how many points ``moved`` to it since the previous centres,
    and its furthest point as ``outlier`` unless all its points are equal.
    """
    point = F.struct(*_SCALED_COLUMNS)
    outlier = F.max(F.struct("nearest.distance", point.alias("point")))
    found = (
        points.withColumn("nearest", _nearest_centroid(centres))
        .groupBy("nearest.group")
        .agg(
            F.struct(*map(F.avg, _SCALED_COLUMNS)).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(
                F.col("nearest.group") != _nearest_centroid(previous)["group"]
            ).alias("moved"),
            F.when(F.min(point) < F.max(point), outlier).alias("outlier"),
        )
    )
    return sorted(
        found.collect(), key=lambda group: (group.mean[_VOLATILITY_AXIS], group.mean)
    )


def _fit_kmeans(
    points: DataFrame, centres: list[Centroid], groups: int, unsettled: float
) -> list[Centroid]:
    """Lloyd's passes. Returns the centres that define the final groups, calmest group first."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        found = _compute_cluster_stats(points, centres, previous or centres)
        if not found:
            return centres
        if previous and sum(g.moved for g in found) <= unsettled * sum(
            g.size for g in found
        ):
            return previous

        outliers = [group.outlier for group in found if group.outlier]
        previous = [centres[group.group] for group in found]
        centres = [tuple(group.mean) for group in found]
        if len(found) < groups and outliers:
            previous, centres = None, [*centres, tuple(max(outliers).point)]
    raise RuntimeError(f"The groups did not settle in {_MAX_ITERATIONS} passes.")
