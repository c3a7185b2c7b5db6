"""DataFrame helpers for reading corpus tables and adding columns."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from stockwright.session import apply_defaults
from stockwright.sources.shipping import ship_package

# Spark's default batch sizes assume short rows. These keep batches of full documents small.
TEXT_SESSION_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply long-text defaults to unset session options and ship this package to the executors."""
    apply_defaults(spark)
    apply_defaults(spark, TEXT_SESSION_DEFAULTS)
    ship_package(spark)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Prepare the session and read the named Parquet table from `data_dir`."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
