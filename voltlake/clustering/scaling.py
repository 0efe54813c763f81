"""Standardize features so that no single feature dominates distance calculations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.stats import aggregate_by_column


def scaled_name(column: str) -> str:
    """Return the name of the scaled output column for ``column``."""
    return f"{column}_scaled"


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using population standard deviation (MLlib uses sample standard deviation)."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and standard deviation in a single pass."""
        moments = aggregate_by_column(
            df,
            columns,
            lambda name: {
                "mean": F.avg(name),
                # Floating-point error can give a constant column a tiny nonzero standard deviation.
                "deviation": F.when(F.min(name) < F.max(name), F.stddev_pop(name)),
            },
        ).collect()
        return cls(
            {row.column_name: row.mean or 0.0 for row in moments},
            {row.column_name: row.deviation or 0.0 for row in moments},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardized column for each feature. Constant columns scale to 0."""
        return df.withColumns(
            {scaled_name(name): self._scaled(name) for name in self.means}
        )

    def _scaled(self, name: str) -> Column:
        stddev = self.deviations[name]
        return (F.col(name) - self.means[name]) / stddev if stddev else F.lit(0.0)


def scaling_report(scaled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mean and sample standard deviation before and after scaling."""
    return aggregate_by_column(
        scaled_df,
        columns,
        lambda name: {
            "original_mean": F.avg(name),
            "original_stddev": F.stddev_samp(name),
            "scaled_mean": F.avg(scaled_name(name)),
            "scaled_stddev": F.stddev_samp(scaled_name(name)),
        },
    )
