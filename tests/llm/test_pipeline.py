"""The stages from raw documents to token ids, on small rows made up here."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, _copy string, _words int, row int, profile string, hash int, place int, rate double"


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeioulmnrst", k=r.randint(2, 7))).capitalize() + "." * (i % 9 == 8) for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    insult = " you worthless clown" * 5  # a made-up insult
    texts = {i: prose(i) for i in range(60)} | {i: prose(i) + insult for i in range(60, 80)}
    texts |= {80 + i: prose(0) for i in range(5)}  # copies of the first text
    texts |= {90: prose(1) + " Anend", 91: "too short", 92: "", 93: None, 94: prose(94).replace(" ", " &&&### ")}
    rows = [(i, t, "en") for i, t in texts.items()] + [(None, prose(1), "en"), (2, "Another text. " + prose(200), "en")]
    extra = ("mine", 7, 1, "p", 2, 3, 0.5)
    spark.createDataFrame([(*r, *extra) for r in rows], DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 80), int(60 <= i < 80)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_removes_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "test_stage")
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        assert docs.filter("_copy != 'mine' or _words != 7 or row != 1 or rate != 0.5").count() == 0
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {None, *range(60)}
    copies = {*range(80, 85), 90}
    assert left["quality rules"] == clean | {*range(60, 80)} | copies
    assert left["toxicity"] == clean | copies
    assert left["near copies"] == clean
    assert left["language mix"] <= clean


def test_of_rows_with_one_id_the_same_text_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [corpus_pipeline.drop_near_copies(spark, docs.repartition(n), folder).filter("doc_id = 2").select(F.xxhash64("text")).collect() for n in (1, 5)]
    assert len(kept[0]) == 1 and kept[0] == kept[1]


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    ids = corpus_pipeline.run(spark, folder)
    assert ids.count() > 0 and ids.filter("token_ids is null").count() == 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
