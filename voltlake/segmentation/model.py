"""A fitted segmentation model that can be saved and used to label customers later."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltlake.clustering import kmeans
from voltlake.clustering.scaling import Scaler
from voltlake.runtime import create_small_dataframe
from voltlake.segmentation.rfm import FEATURES, SCALED_FEATURES
from voltlake.storage.table import Table

Centroids = Sequence[Sequence[float]]

# Centroids of the current segmentation, in scaled (recency, frequency, monetary) space.
CURRENT_CENTROIDS = (
    (0.8, -0.4, -0.4),
    (-0.5, 3.0, 3.0),
    (2.5, -0.6, -0.6),
    (-0.5, -0.4, -0.4),
    (-0.5, 0.8, 0.8),
)

MODEL_SCHEMA = "feature string, mean double, deviation double, centroids array<double>"


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centroids and the scaler that defines their feature space."""

    scaler: Scaler
    centroids: Centroids

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        """Load the most recently saved model from ``table``."""
        rows_by_feature = {row.feature: row for row in table.read().take(len(FEATURES))}
        scaler = Scaler(
            {feature: rows_by_feature[feature].mean for feature in FEATURES},
            {feature: rows_by_feature[feature].deviation for feature in FEATURES},
        )
        return cls(
            scaler,
            list(zip(*(rows_by_feature[feature].centroids for feature in FEATURES))),
        )

    def save(self, table: Table) -> None:
        """Write one row per feature with its scaling parameters and centroid coordinates."""
        rows = [
            {
                "feature": feature,
                "mean": self.scaler.means[feature],
                "deviation": self.scaler.deviations[feature],
                "centroids": [centroid[axis] for centroid in self.centroids],
            }
            for axis, feature in enumerate(FEATURES)
        ]
        table.replace(create_small_dataframe(table.spark, rows, MODEL_SCHEMA))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add each customer's scaled features, nearest ``cluster`` and ``distance`` to it."""
        return kmeans.assign(
            self.scaler.transform(features), SCALED_FEATURES, self.centroids
        )


def fit_segments(
    features: DataFrame, k: int = 5, seed: int = kmeans.SEED
) -> tuple[SegmentModel, kmeans.Clustering | None]:
    """Scale the features and fit k-means; the clustering is ``None`` if there are no customers."""
    scaler = Scaler.fit(features, FEATURES)
    clustering = kmeans.fit(scaler.transform(features), SCALED_FEATURES, [k], seed).get(
        k
    )
    return (
        SegmentModel(scaler, clustering.centroids.tolist() if clustering else []),
        clustering,
    )


def refit_segments(features: DataFrame, previous: SegmentModel) -> SegmentModel:
    """Refit the scaler and warm-start k-means from the previous centroids, keeping cluster IDs."""
    scaler = Scaler.fit(features, FEATURES)
    clustering = kmeans.warm_start(
        scaler.transform(features), SCALED_FEATURES, previous.centroids
    )
    return SegmentModel(scaler, clustering.centroids.tolist())
