"""Readers that load input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter import schemas

INPUT_SCHEMAS = {
    "baskets": schemas.BASKETS,
    "csv_files": schemas.CSV_FILES,
    "dividends": schemas.DIVIDENDS,
    "load_dividends": schemas.STAGED_DIVIDENDS,
    "load_prices": schemas.STAGED_PRICES,
    "lookups": schemas.LOOKUPS,
    "market_feed": schemas.MARKET_FEED,
    "prices": schemas.PRICES,
    "published_returns": schemas.PUBLISHED_RETURNS,
    "quote_pages": schemas.QUOTE_PAGES,
    "report_log": schemas.REPORT_LOG,
    "return_snapshots": schemas.RETURN_SNAPSHOTS,
}

# Streams process a backlog in micro-batches of roughly this size, oldest files first.
MAX_BATCH_BYTES = 64 << 30


def read_landed(
    spark: SparkSession, path: str | list[str], input_name: str
) -> DataFrame:
    """Recursively read the Parquet files under one or more paths, using the named input's schema."""
    return spark.read.load(
        path, "parquet", INPUT_SCHEMAS[input_name], recursiveFileLookup=True
    )


def list_landed(spark: SparkSession, path: str) -> DataFrame:
    """List the files that `read_landed` would read, as `schemas.LANDED_FILES`, without opening them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length AS bytes", "unix_millis(modificationTime) AS modified_ms"
    )


def stream_landed(
    spark: SparkSession,
    path: str,
    input_name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land at or below a path, using the named input's schema."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(INPUT_SCHEMAS[input_name])
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def table_paths(data_dir: str, *names: str) -> dict[str, str]:
    """Map each table name to its path in a data folder."""
    return {name: f"{data_dir}/{name}.parquet" for name in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a data folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        table_paths(data_dir, name)[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
