"""Reading landing extracts stored as one Parquet dataset per entity.

An extract holds exactly what the entity's landing CSV files hold (all
strings, with ``year`` and ``month`` of the landing folder), so every curated
or reporting job can start from it as well as from the CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_extract(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The extract ``<source_dir>/<entity>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{entity}.parquet")
