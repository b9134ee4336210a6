"""Readers for landed profile service responses: Parquet files with one row per HTTP response, or raw bodies."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import RESPONSE_SCHEMA
from starloom.sources.tables import batch_limit_option, read_parquet, stream_parquet


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses that have landed so far."""
    return read_parquet(spark, path, RESPONSE_SCHEMA)


def stream_responses(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream responses as they land, reading at most `max_files` files per batch."""
    return stream_parquet(spark, path, RESPONSE_SCHEMA, max_files)


def stream_bodies(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream raw UTF-8 response bodies as they land, with the same schema as `stream_responses`.

    A `.json` file holds a single, possibly multiline body. A `.jsonl` file holds one body per non-blank line.
    Both `fetched_at` and `response_id` are derived from the file's modification time.
    """

    def stream_text_files(glob_pattern: str, whole_text: bool) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, **batch_limit_option(spark, max_files)
        )
        return reader.text(
            path, wholetext=whole_text, pathGlobFilter=glob_pattern
        ).selectExpr(
            "unix_millis(_metadata.file_modification_time) AS response_id",
            "bigint(NULL) AS run_id",
            "_metadata.file_modification_time AS fetched_at",
            "int(NULL) AS http_status",
            "value AS body",
        )

    return stream_text_files("*.json", True).union(
        stream_text_files("*.jsonl", False).filter("trim(body) <> ''")
    )
