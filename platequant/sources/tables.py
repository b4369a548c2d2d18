"""Read and write the laboratory's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platequant.schemas import TABLE_SCHEMAS
from platequant.sources.paths import literal_path

FILES_PER_BATCH = 2000


def _table_path(data_dir: str, name: str) -> str:
    return f"{literal_path(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including all files regardless of age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file or folder.
    return reader.parquet(_table_path(data_dir, "{" + name + "}"))


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options. By default, Spark ignores files over a week older than the newest it has seen."""
    return {"maxFileAge": "365000d", "maxFilesPerTrigger": str(files_per_batch)}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
