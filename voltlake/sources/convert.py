"""Convert JSON array files to JSON Lines files that a sync can load."""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.variants import allow_repeated_fields, json_fields
from voltlake.runtime import create_small_dataframe
from voltlake.sources.splitting import array_as_lines
from voltlake.storage.named_files import (
    read_files,
    is_accessible_from_executors,
    write_files,
)
from voltlake.storage.table import Table

# File systems limit file name length, so names longer than this are replaced with a hash.
MAX_NAME_LENGTH = 200
CONVERTED_SCHEMA = (
    "file_name string, feed string, landed_at timestamp_ntz, body string, reason string"
)


class ConversionResult(NamedTuple):
    """The output directory and the persisted conversion report, with one row per source file.

    The report maps each ``file_name`` to its output ``name`` or the ``reason`` it was skipped.
    """

    folder: str
    report: DataFrame

    def skipped(self) -> DataFrame:
        """Return the files that were not converted, with the reason for each."""
        return self.report.filter(F.col("reason").isNotNull()).select(
            "file_name", "reason"
        )

    def rejects(self) -> DataFrame:
        """Return the landed files that failed conversion, in the sync's rejected-record schema."""
        return self.report.filter(
            F.col("reason").isNotNull() & F.col("feed").isNotNull()
        ).select(
            "feed",
            "file_name",
            F.lit(None).cast("string").alias("record"),
            F.col("reason").alias("reject_reason"),
        )

    def landed(self) -> DataFrame:
        """Read the converted files back as landed-file rows for a sync to load."""
        return self._outputs().select(
            "file_name",
            "feed",
            F.lit("jsonl").alias("file_format"),
            "landed_at",
            "body",
        )

    def lines(self) -> DataFrame:
        """Read back each output line with its source file name and 1-based line number."""
        lines = F.posexplode(F.array_remove(F.split("body", "\n"), "")).alias(
            "index", "line"
        )
        line_no = (F.col("index").cast("bigint") + 1).alias("line_no")
        return (
            self._outputs()
            .select("file_name", lines)
            .select("file_name", line_no, "line")
        )

    def _outputs(self) -> DataFrame:
        return read_files(self.report.filter(F.col("reason").isNull()), self.folder)


def convert_json_arrays(
    files: DataFrame, target_dir: str, expected_files: Sequence[str] = ()
) -> ConversionResult:
    """Convert each landed ``x.json`` to ``<target_dir>/files/x.jsonl``, overwriting prior output.

    Malformed and non-array files do not fail the job. They are reported with a reason, as are any
    ``expected_files`` that are missing. The report, ``<target_dir>/report``, is committed only
    after all outputs are written. It also records the output directory, which is unique per run
    on file systems where tasks cannot overwrite files.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = zip(
                *(array_as_lines(body.as_py() or "") for body in batch["body"])
            )
            lines, reasons = (pa.array(values, pa.string()) for values in results)
            yield batch.set_column(3, "body", lines).append_column("reason", reasons)

    converted = (
        files.filter(F.col("file_format") == "json")
        .select(
            "file_name", "feed", "landed_at", F.make_valid_utf8("body").alias("body")
        )
        .mapInArrow(convert_batches, CONVERTED_SCHEMA)
        .withColumn(
            "name", F.when(F.col("reason").isNull(), _output_name(F.col("file_name")))
        )
    )
    can_overwrite = is_accessible_from_executors(files.sparkSession, target_dir)
    output_dir = f"{target_dir}/files" + (
        "" if can_overwrite else f"-{uuid.uuid4().hex}"
    )
    report = write_files(converted, output_dir).withColumn("folder", F.lit(output_dir))
    if expected_files:
        report = report.unionByName(
            _find_missing_files(files, expected_files), allowMissingColumns=True
        )
    return ConversionResult(
        output_dir, Table(files.sparkSession, f"{target_dir}/report").replace(report)
    )


def _output_name(source_name: Column) -> Column:
    is_within_limit = F.length(F.url_encode(source_name)) <= MAX_NAME_LENGTH
    hashed_name = F.concat(F.sha2(source_name, 256), F.lit(".jsonl"))
    return F.when(is_within_limit, F.concat(source_name, F.lit("l"))).otherwise(
        hashed_name
    )


def _find_missing_files(files: DataFrame, expected_files: Sequence[str]) -> DataFrame:
    rows = [{"file_name": name, "reason": "missing"} for name in expected_files]
    expected_df = create_small_dataframe(
        files.sparkSession, rows, "file_name string, reason string"
    )
    landed_df = files.select("file_name").join(expected_df, "file_name", "semi")
    return expected_df.join(landed_df.distinct(), "file_name", "anti")


def with_field_counts(lines: DataFrame) -> DataFrame:
    """Add total and null field counts per line. Both are null if the line is not a JSON object."""
    allow_repeated_fields(lines.sparkSession)
    values = F.map_values(json_fields(F.try_parse_json("line")))
    null_values = F.filter("values", lambda value: F.is_variant_null(value))
    return lines.withColumn("values", values).select(
        *lines.columns,
        F.array_size("values").alias("field_count"),
        F.array_size(null_values).alias("null_fields"),
    )
