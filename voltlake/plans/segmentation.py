"""Segmentation job that clusters customers by their features and exports CSVs for marketing."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.clustering.kmeans import SEED
from voltlake.runtime import run_together
from voltlake.segmentation.model import SegmentModel, fit_segments, refit_segments
from voltlake.segmentation.rfm import FEATURES
from voltlake.segmentation.segments import (
    export_summary,
    assign_segment_names,
    segment_summary,
)
from voltlake.sources.files import export_csv
from voltlake.storage.table import Table

EXPORT_COLUMNS = (
    "customer_id",
    *FEATURES,
    "cluster",
    "cluster_name",
    "segment_priority",
)


class Segmentation(NamedTuple):
    """The segmented customers and the directories of the two CSV exports."""

    customers: DataFrame
    customers_csv: str
    summary_csv: str


def segment_customers(
    features: DataFrame,
    output_dir: str,
    k: int = 5,
    seed: int = SEED,
    warm_start: bool = False,
) -> Segmentation:
    """Cluster customers, assign segment names, and write the results under ``output_dir``.

    ``customer_segments`` is sorted by priority, then descending spend, and ``segment_summary`` by
    descending revenue share. ``segment_model`` stores the model for scoring customers later.
    With ``warm_start``, refit the saved model instead of fitting a new one with ``k`` and ``seed``.
    """
    spark = features.sparkSession
    model_table = Table(spark, f"{output_dir}/segment_model")
    if warm_start:
        model = refit_segments(features, SegmentModel.load(model_table))
    else:
        model, _ = fit_segments(features, k, seed)
    customers = assign_segment_names(model.assign(features)).select(*EXPORT_COLUMNS)
    sort_order = ["segment_priority", F.desc("monetary"), "customer_id"]
    customers_csv, summary_csv, _ = run_together(
        spark,
        lambda: export_csv(customers, f"{output_dir}/customer_segments", sort_order),
        lambda: export_summary(
            segment_summary(customers), f"{output_dir}/segment_summary"
        ),
        lambda: model.save(model_table),
    )
    return Segmentation(customers, customers_csv, summary_csv)
