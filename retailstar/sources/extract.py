"""Extract and dimension readers.

A source folder holds one table per name (`<folder>/<name>.parquet`, a file or a
folder of part files). The flat extract can also arrive as CSV with a header; its
schema is declared either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The flat extract of order lines, with its 27 declared columns."""
    reader = spark.read.schema(schemas.EXTRACT).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    return reader.load(path).select(*schemas.EXTRACT_NAMES)


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """Later extracts: the 27 columns plus batch_seq and extracted_at."""
    return spark.read.schema(schemas.DELTA).parquet(path).select(*schemas.DELTA.names)


def read_delta_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Later extracts as a stream of parquet files arriving in `folder`.

    `glob` restricts the stream to matching file names, `files_per_trigger` caps
    how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schemas.DELTA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder).select(*schemas.DELTA.names)


def read_loaded_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOADED_CUSTOMERS).parquet(path)


def read_loaded_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOADED_PRODUCTS).parquet(path)


def read_loaded_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOADED_LOCATIONS).parquet(path)


def read_returns(spark: SparkSession, path: str) -> DataFrame:
    """Notices about returned products of orders."""
    return spark.read.schema(schemas.RETURNS).parquet(path)
