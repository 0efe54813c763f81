"""Read and write CSV and JSON files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.runtime import repartition_if_few_files
from voltlake.sources.splitting import csv_blocks
from voltlake.storage.named_files import make_file_opener, is_accessible_from_executors
from voltlake.storage.table import Table

# Schema of landed-file rows. A single CSV or JSON Lines file may span multiple rows.
LANDED_SCHEMA = "file_name string, feed string, file_format string, landed_at timestamp_ntz, body string"

SPARK_FORMATS = {"csv": "csv", "jsonl": "json"}
CSV_BLOCK_BYTES = 2 * 1024**2
# Column where Spark's built-in readers store the raw text of records that do not match the schema.
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# CSV with a header row. Quoted fields may contain commas, line breaks and doubled quotes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_landed(
    spark: SparkSession, landing_dir: str, block_bytes: int = CSV_BLOCK_BYTES
) -> DataFrame:
    """Read non-empty ``<landing_dir>/<feed>/<name>.<csv|json|jsonl>`` files as landed-file rows.

    JSON Lines files are split across tasks, and CSV files are streamed in blocks that each repeat
    the header, so both can be any size. JSON files are read whole into a single row, as are CSV
    files on file systems that tasks cannot access directly.
    """
    feeds_glob = f"{landing_dir}/*"
    lines = to_landed_rows(
        spark.read.text(feeds_glob, lineSep="\n", pathGlobFilter="*.jsonl"), "\n"
    )
    can_stream = is_accessible_from_executors(spark, landing_dir)
    file_glob = "*.json" if can_stream else "*.{csv,json}"
    whole_files = to_landed_rows(
        spark.read.text(feeds_glob, wholetext=True, pathGlobFilter=file_glob)
    )
    landed_df = whole_files.unionByName(lines)
    return (
        landed_df.unionByName(_read_csv_blocks(spark, feeds_glob, block_bytes))
        if can_stream
        else landed_df
    )


def _read_csv_blocks(
    spark: SparkSession, feeds_glob: str, block_bytes: int
) -> DataFrame:
    files = spark.read.load(feeds_glob, "binaryFile", pathGlobFilter="*.csv").filter(
        "length > 0"
    )
    paths = to_landed_rows(files.select(F.col("path").alias("value"), "_metadata"))
    open_file = make_file_opener()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            with open_file(file_row["body"][0].as_py()) as stream:
                for block in csv_blocks(stream, block_bytes):
                    body = pa.array([block.decode(errors="replace")])
                    yield file_row.drop_columns("body").append_column("body", body)

    return repartition_if_few_files(paths.mapInArrow(read_blocks, LANDED_SCHEMA))


def source_file_name() -> Column:
    """Return each row's source file name. Rows must be read directly from a file source."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def landed_at() -> Column:
    """Return the source file's modification time as a UTC ``timestamp_ntz``.

    Rows must be read directly from a file source.
    """
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), modified_at)


def to_landed_rows(text_df: DataFrame, terminator: str = "") -> DataFrame:
    """Convert Spark text source rows to landed-file rows, appending ``terminator`` to each body."""
    feed = F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
    return text_df.select(
        F.concat_ws("/", feed, source_file_name()).alias("file_name"),
        feed.alias("feed"),
        F.substring_index(source_file_name(), ".", -1).alias("file_format"),
        landed_at().alias("landed_at"),
        F.concat("value", F.lit(terminator)).alias("body"),
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with matching headers in FAILFAST mode, inferring ``schema`` if omitted."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, inferSchema=schema is None, enforceSchema=False, mode="FAILFAST"
    )


def read_jsonl(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines files in FAILFAST mode, inferring ``schema`` if omitted."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_with_corrupt_records(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read 'csv' or 'jsonl' files, capturing malformed records in `CORRUPT_RECORD_COLUMN`.

    The files must share a schema. If ``schema`` is omitted, inferring it takes an extra pass over
    the files. ``options`` are passed to Spark's reader; for example, ``multiLine='false'`` lets a
    CSV file be split across tasks.
    """
    dialect = {**CSV_DIALECT, "enforceSchema": "false"} if file_format == "csv" else {}
    reader = spark.read.format(SPARK_FORMATS[file_format]).options(
        **{**dialect, **options}
    )
    fields = (
        StructType.fromDDL(schema)
        if schema
        else reader.load(path, inferSchema=True).schema
    )
    data_schema = StructType(
        [field for field in fields if field.name != CORRUPT_RECORD_COLUMN]
    )
    return reader.load(
        path, schema=data_schema.add(CORRUPT_RECORD_COLUMN, "string"), mode="PERMISSIVE"
    )


def export_csv(
    df: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ()
) -> str:
    """Write CSV files with headers as a new version in ``output_dir`` and return its path.

    Reading the files in name order yields the rows sorted by ``order_by``.
    """
    table = Table(df.sparkSession, output_dir, "csv", CSV_DIALECT)
    table.replace(df.orderBy(*order_by) if order_by else df)
    return table.current_parts()[0].path
