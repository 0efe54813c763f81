"""Summarize arbitrarily large point sets by binning them into grid cells.

Every point contributes to its cell's size, mean and variance; there is no sampling. Cells are
narrow near the origin and widen in proportion to their distance from it, so most points are binned
at high resolution while distant outliers still get their own cells. The number of cells along an
axis grows only logarithmically with its range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grid_cells(
    points: DataFrame,
    columns: Sequence[str],
    axes: Sequence[Column],
    resolution: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``size``, ``mean`` and total ``variance`` of ``columns`` per non-empty cell.

    ``axes`` are the grid coordinate expressions, and ``resolution`` is the number of cells per
    unit near the origin. Each group of ``keys`` is binned separately.
    """
    indexes = [F.floor(F.asinh(axis) * resolution + 0.5) for axis in axes]
    return points.groupBy(
        *keys, *(index.alias(f"_{i}") for i, index in enumerate(indexes))
    ).agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, columns)).alias("mean"),
        sum(map(F.var_pop, columns)).alias("variance"),
    )
