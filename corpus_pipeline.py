"""From raw documents to packed training batches: five stages, each stored before the next one reads it.

Every stage is a function of ``(spark, docs, source_folder)``. All but the last
return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import line_windows, quality_gam, shingle_join, source_mix
from dimloom.llm.common import read_table, stored, word_count
from dimloom.llm.jobs import learn_quality, pack_documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled documents, doesn't reject."""
    model = learn_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return quality_gam.score_texts(whole, model).where("score >= 0.3").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that came before; those left without a word go."""
    cut = line_windows.drop_repeated_lines(docs.select(*docs.columns))
    left = cut.where((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by 80% equal five-word n-grams."""
    return shingle_join.keep_one_of_similar(docs, size=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return source_mix.apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their length bucket and training batch; lengths are tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``; returns the packed corpus."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
