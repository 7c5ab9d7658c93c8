"""Exact deduplication of documents that arrive as a stream, with keyed state that never expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.session import run_folder

#: State lives in RocksDB; a batch checkpoints only its changes, and small stores reserve no disk ahead.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _located(docs: DataFrame) -> DataFrame:
    """Each row's digest, its stable id, and where its content lies: file and row number."""
    return docs.select(
        F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
        F.struct(
            F.col("doc_id").isNull().alias("no_id"),
            "doc_id",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("at"),
        ).alias("row"),
    )


def remember_texts(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Stream the documents that lie under ``path`` through keyed state kept in ``folder``.

    The state has one entry per digest: the row that stays (smallest ``doc_id``,
    then first in file order, with its content's place) and how many rows had
    the text. It lives in RocksDB on the executors' disks, is checkpointed under
    ``folder`` and has no watermark, so nothing expires; a later call with the
    same folder reads only new files and goes on from there. Each micro-batch
    writes its changed entries to a folder of its own, which a replay
    overwrites.

    Returns the current entries: ``digest``, ``first`` and ``group_size``.
    """
    # as a pattern, the path may also be a single file
    parent, _, name = path.rstrip("/").rpartition("/")
    arriving = (
        spark.readStream.schema(spark.read.parquet(path).schema)
        # by default, new files with times a week before the newest one seen are passed over
        .option("maxFileAge", "100000d")
        .parquet(f"{parent}/{{{name}}}")
    )
    entries = _located(arriving).groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size"))
    changes = f"{folder}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            entries.writeStream.outputMode("update")
            .foreachBatch(write_changes)
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # an entry only ever gains rows and an earlier first row, so its latest version has the extremes
    return (
        spark.read.schema(entries.schema)
        .option("recursiveFileLookup", "true")
        .parquet(changes)
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
    )


def deduplicate(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Mark which of the documents under ``path`` stay when equal texts are kept once.

    Texts are equal if they agree after each run of white space becomes one
    space; NULL counts as empty. Of equal texts the row with the smallest
    ``doc_id`` stays (a NULL id only if there is no other, and the first stored
    row among repeats of an id).

    Returns one row per stored row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Rows whose digest occurs more than once are
    also compared byte for byte; the job fails if two different texts ever share
    a digest.
    """
    entries = remember_texts(spark, path, folder or run_folder(spark, "seen-texts"))
    docs = spark.read.parquet(path)
    marked = _located(docs).join(entries, "digest")
    hits = entries.where("group_size > 1").select(F.col("digest").alias("__hit"))
    clashes = (
        docs.select(normalised(F.col("text")).alias("content"))
        .withColumn("__digest", F.unhex(F.sha2("content", 256)))
        .join(hits, F.col("__digest") == F.col("__hit"), "left_semi")
        .groupBy("__digest")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low <> high")
        .count()
    )
    if clashes:
        raise ValueError(f"{clashes} digests are shared by different texts")
    return marked.select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
