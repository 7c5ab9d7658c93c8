"""The pipeline from documents to packed batches, on made-up rows with planted copies, junk and odd columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimloom.llm import shingle_join, source_mix

#: Extra columns are named like those that the operators use themselves.
CLASHING = ["positions", "id", "row", "key", "size", "score", "copies", "word", "n", "__id", "__text", "__row", "__score"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
PASSAGE = "\n".join(f"Shared line {n} of a notice that many of the pages carry." for n in ("one", "two", "three"))


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text), *[f"{c} of {doc_id}" for c in CLASHING])


@pytest.fixture(scope="module")
def rows():
    # made-up prose and junk, so that the quality model has something to tell apart
    rng = random.Random(11)
    syllables = "ta re mi lo sen dar vi ku pel on".split()

    def prose(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
        return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))

    good = [row(i, prose(120), ["web", "books", None][i % 3]) for i in range(120)]
    junk = [row(200 + i, " ".join(rng.choices(["$$$", "###", "||", "<<>>", "99", "CLICK"], k=60))) for i in range(60)]
    near = good[5][1].split()
    near[50] = "changed"
    planted = [row(300, " ".join(near)), row(301, good[6][1]), good[7]]
    planted += [row(310 + i, f"{prose(60)}\n{PASSAGE}\n{prose(60)}") for i in range(3)]
    odd = [row(320, None), row(321, ""), row(None, prose(100)), row(None, None)]
    return good + junk + planted + odd


@pytest.fixture(scope="module")
def source_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 200), 0) for r in rows if r[0] is not None and r[0] < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_packs_clean_documents(spark, rows, source_dir):
    packed = corpus_pipeline.run(spark, source_dir)
    assert packed.columns == [*[f.split()[0].strip("`") for f in SCHEMA.split(", ")], "length", "bucket", "padded_length", "batch"]
    found = packed.collect()
    ids = {r.doc_id for r in found}
    assert not ids & set(range(200, 300)), "junk stays"
    assert not ids & {300, 301}, "near or exact copies stay"
    assert not ids & {320, 321}, "documents without a word stay"
    assert {r.doc_id for r in found if r.text.count("Shared line") == 3} <= {310}
    original = {r[0]: r for r in rows}
    for r in found:
        assert [r[c] for c in CLASHING] == [f"{c} of {r.doc_id}" for c in CLASHING]
        assert r.doc_id in (None, 311, 312) or r.text == original[r.doc_id][1]


def test_every_stage_keeps_clean_documents_and_columns(spark, rows, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    clean = set(range(120))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, source_dir)
        assert docs.columns == spark.read.parquet(f"{source_dir}/documents.parquet").columns, name
        assert clean <= {r.doc_id for r in docs.select("doc_id").collect()}, name


def test_every_stage_takes_an_empty_table(spark, source_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source_dir).count() == 0, name


def test_one_of_similar_documents_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).where("doc_id is null or doc_id < 200 or doc_id >= 300")
    kept = shingle_join.keep_one_of_similar(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in kept if r.doc_id is not None} == dict.fromkeys(
        [*range(120), 310, 311, 312, 320, 321], 1
    )


def test_mix_repeats_whole_documents(spark, rows):
    docs = spark.createDataFrame(rows[:120], SCHEMA)
    taken = source_mix.mix_sources(docs).select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    want = {r.doc_id: r.copies for r in taken.collect() if r.copies}
    got = {r.doc_id: r["count"] for r in source_mix.apply_mix(docs).groupBy("doc_id").count().collect()}
    assert got == want and max(want.values()) == 2
