"""Top-N queries, ranks and percentages of totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.numeric import percent


def get_top_rows(
    df: DataFrame, n: int, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, with a 1-based ``position`` column.

    Ties are broken by ``tiebreakers`` in ascending order, and nulls always sort last. Each task
    keeps only its own top rows, which avoids a full sort.
    """
    order_by = [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def grand_totals(df: DataFrame, *measures: str) -> Column:
    """Return a struct of the sums of ``measures`` over all of ``df``, for use on each row.

    This is a scalar subquery, so unlike a window it does not move all rows into one partition.
    """
    return df.agg(F.struct(*(F.sum(name).alias(name) for name in measures))).scalar()


def average_rank(measure: Column, descending: bool = False) -> Column:
    """Return the 1-based rank, giving ties the mean of their positions. For small inputs only."""
    window = Window.orderBy(measure.desc() if descending else measure.asc())
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def share_of_total(measure: Column) -> Column:
    """Return ``measure`` as a percentage of its sum over all rows. For small inputs only."""
    return percent(measure, F.sum(measure).over(Window.partitionBy()))


def running_total(measure: Column, order_by: Sequence[Column]) -> Column:
    """Return the cumulative sum of ``measure`` through the current row. For small inputs only."""
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(measure).over(window)
