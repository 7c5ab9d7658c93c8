"""Reading sources inside jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.sources import read_source


def read(spark: SparkSession, source_dir: str, name: str, where=None, required: bool = True) -> DataFrame:
    return read_source(spark, source_dir, name, where=where, required=required)
