"""Corpus jobs: functions of ``(spark, source_folder)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import (
    collocations,
    language_ppm,
    length_buckets,
    line_windows,
    quality_gam,
    rule_ledger,
    shingle_join,
    source_mix,
    stream_dedup,
    suffix_dedup,
    token_counts,
    url_filter,
)
from dimloom.llm.common import read_table, stored


def id_fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def learn_quality(docs: DataFrame, labels: DataFrame) -> quality_gam.AdditiveModel:
    """The quality model, learned from labels outside the held-out fifth of the ids."""
    return quality_gam.learn(docs, labels.where(id_fold(5) != 0), "quality")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, and whether it reaches 0.3."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_quality(docs, read_table(spark, source_dir, "labels"))
    return quality_gam.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(id_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer that token counts and token budgets refer to."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, source_dir, "documents"), vocabulary_file(tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return stream_dedup.deduplicate(spark, f"{source_dir}/documents.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the ids."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(id_fold(3) == 1, F.lit(False))
    trees = language_ppm.learn_languages(docs.where(~held_out))
    return language_ppm.identify(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements, failed-rule bits, and the verdict of the current policy."""
    ledger = rule_ledger.rule_ledger(read_table(spark, source_dir, "documents"))
    return ledger.withColumn("base_failed", ~rule_ledger.passes("base")).withColumn(
        "kept", rule_ledger.passes("base") & rule_ledger.passes("v1")
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 over the sources takes from each document."""
    return source_mix.mix_sources(read_table(spark, source_dir, "documents"))


def packed_batches(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length bucket and training batch of every document; lengths are tokens."""
    counted = token_counts.count_tokens(read_table(spark, source_dir, "documents"), vocabulary_file(tokenizer_dir))
    lengths = stored(counted.select("doc_id", "n_tokens"), "token-lengths")
    return length_buckets.pack(lengths, F.col("n_tokens")).drop("n_tokens")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the length bucket and training batch of every row; lengths are tokens."""
    # ids may repeat, so rows are numbered, and stored to keep their numbers
    number = F.monotonically_increasing_id().alias("row")
    numbered = stored(docs.select(F.struct("*").alias("doc"), number), "numbered-documents")
    texts = numbered.select(F.col("row").alias("doc_id"), "doc.text")
    tokens = token_counts.count_tokens(texts, vocabulary_file(tokenizer_dir)).select(F.col("doc_id").alias("row"), "n_tokens")
    lengths = stored(numbered.select("row", "doc.doc_id").join(tokens, "row"), "token-lengths")
    batches = length_buckets.pack(lengths, F.col("n_tokens")).drop("doc_id", "n_tokens")
    added = batches.drop("row").columns
    kept = [F.col(f"doc.`{name}`") for name in docs.columns if name.lower() not in added]
    return numbered.join(batches, "row").select(*kept, *added)


def line_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that an earlier document holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_windows.drop_repeated_lines(docs)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85% equal four-word shingles."""
    return shingle_join.group_similar(read_table(spark, source_dir, "documents"), size=4, percent=85)


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    cut = suffix_dedup.drop_repeated_bytes(read_table(spark, source_dir, "documents"), depth=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Host, path and verdict of each rule of the crawl.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, source_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Whether each page may be used, by the rule for its URL or else by those for its aliases."""
    if rules is None:
        rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), rules).drop("url")


def top_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.mine_phrases(read_table(spark, source_dir, "documents"))
