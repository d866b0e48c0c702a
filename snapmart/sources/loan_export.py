"""Read and write the loan system export: one table of all snapshots, usually CSV with a header."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.schema import build_string_schema
from snapmart.sources.inbox import create_file_stream_reader

# RFC 4180: quotes in a quoted field are escaped by doubling; backslashes and spaces are literal.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}

_ROWS_PER_CHUNK = 4096


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's `spark.sql.files.maxPartitionBytes` setting in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _is_valid_record(line: Column, num_fields: int) -> Column:
    """Check whether `line` is a complete, well-formed CSV record with `num_fields` fields."""
    field_pattern = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}+\z")


@dataclass(frozen=True)
class CsvExport:
    """A CSV file or directory of CSV files with headers. All columns are read as strings.

    `columns` lists the expected column names and defaults to the first header found. A header
    mismatch fails the read instead of loading values into the wrong columns.

    Quoted fields may contain newlines. Such files are not splittable, because record boundaries
    cannot be found mid-file, so each is read by a single task. A file larger than
    `spark.sql.files.maxPartitionBytes` is split across tasks if a pre-scan confirms that every line
    is a well-formed record. `split_files` extends this to files of any size with balanced quotes on
    every line.
    """

    path: str
    columns: Sequence[str] | None = None
    split_files: bool = False

    def _schema(self, spark: SparkSession) -> StructType:
        return build_string_schema(
            self.columns
            or spark.read.options(**_CSV_READ_OPTIONS).csv(self.path).columns
        )

    def _files_to_split(self, spark: SparkSession, num_fields: int) -> list[str]:
        lines_df = spark.read.text(self.path, recursiveFileLookup=True)
        if self.split_files:
            quote_count = F.octet_length("value") - F.octet_length(
                F.replace("value", F.lit('"'))
            )
            is_complete_record = quote_count % 2 == 0
        else:
            lines_df = lines_df.filter(
                F.col("_metadata.file_size") > _get_max_partition_bytes(spark)
            )
            is_complete_record = (F.col("value") == "") | _is_valid_record(
                F.col("value"), num_fields
            )
        files_df = lines_df.groupBy("_metadata.file_path").agg(
            F.bool_and(is_complete_record).alias("whole")
        )
        return [path for path, _ in files_df.filter("whole").collect()]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files under `path` into a DataFrame."""
        schema = self._schema(spark)

        def read_csv(**options: bool) -> DataFrame:
            return (
                spark.read.options(**{**_CSV_READ_OPTIONS, **options})
                .schema(schema)
                .csv(self.path)
            )

        splittable_paths = self._files_to_split(spark, len(schema))
        if not splittable_paths:
            return read_csv()
        is_splittable = F.col("_metadata.file_path").isin(splittable_paths)
        return (
            read_csv(multiLine=False)
            .filter(is_splittable)
            .union(read_csv().filter(~is_splittable))
        )

    def read_stream(self, spark: SparkSession, **options: str | int) -> DataFrame:
        """Read the files under `path` as a stream. If `columns` is unset, one must already exist.

        `options` are passed to Spark's file source, e.g. `maxFilesPerTrigger`. Streamed files are
        never split.
        """
        reader = create_file_stream_reader(spark, self._schema(spark))
        return reader.options(**_CSV_READ_OPTIONS, **options).csv(self.path)


def read_export(spark: SparkSession, source: str | CsvExport | DataFrame) -> DataFrame:
    """Load `source` as a DataFrame. A path is read as CSV unless it ends in `.parquet`."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, CsvExport):
        return source.read(spark)
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return CsvExport(source).read(spark)


def _estimate_max_rows(df: DataFrame, max_bytes: int) -> int:
    """Estimate how many consecutive rows fit in `max_bytes` of text in the worst case.

    The average row size would miss clusters of large rows, and the maximum alone would produce tiny
    files. Rows are therefore measured in chunks, and the estimate uses the largest chunk.
    """
    row_sizes_df = df.select(
        F.octet_length(F.struct("*").cast("string")).alias("bytes")
    )
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {_ROWS_PER_CHUNK}")
    chunks = row_sizes_df.withColumn("stretch", chunk_id).groupBy("stretch")
    chunk_sizes_df = chunks.agg(
        F.sum("bytes").alias("total"), F.max("bytes").alias("longest")
    )
    max_chunk_bytes, max_row_bytes = chunk_sizes_df.agg(
        F.max("total"), F.max("longest")
    ).first()
    if max_chunk_bytes is None:
        return 1
    return max(
        max_bytes // max_chunk_bytes * _ROWS_PER_CHUNK, max_bytes // max_row_bytes, 1
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int | None = None) -> str:
    """Write `df` to the new directory `path` in the export's CSV format and return the path.

    A single task may have to read an entire file, so files are capped at
    `spark.sql.files.maxPartitionBytes`, and at `rows_per_file` if given. This evaluates `df` twice:
    once to measure row sizes and once to write.
    """
    # Halve the size limit, since escaping quotes can double the length of a value.
    estimated_max_rows = _estimate_max_rows(
        df, _get_max_partition_bytes(df.sparkSession) // 2
    )
    max_records = min(estimated_max_rows, rows_per_file or estimated_max_rows)
    df.write.options(**_CSV_DIALECT, maxRecordsPerFile=max_records).csv(path)
    return path
