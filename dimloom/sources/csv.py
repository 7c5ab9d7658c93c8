"""Sources delivered as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_header(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header line: names from the header, every column text.

    Quoted values may hold commas, doubled quotes and line breaks; outer
    spaces inside values are kept and an empty field reads as NULL. No
    schema is inferred, so the read is one pass and the types never drift.

    A file whose values may hold line breaks has to be read by one task. Pass
    ``multi_line=False`` for files without them, and Spark splits large ones.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
