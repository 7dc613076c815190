"""The pipeline's stages on small invented tables whose ids repeat or are missing."""

import random
import zlib

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string"


def prose(seed: int) -> str:
    return " ".join(f"word{random.Random(seed * 1000 + k).randrange(10**6)}" for k in range(60))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_repeated_rows_and_ids_lose_copies_only(spark, stage):
    a, b, c, d = map(prose, range(4))
    rows = [(-3, a, "en"), (-3, a, "en"), (-3, a, "de"), (5, b, "en"), (5, c, "en"), (70, c, "en"), (None, d, "en"), (None, d, "en")]
    left = stage(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), "")
    assert left.columns == ["doc_id", "text", "lang"]
    assert sorted(r.text for r in left.collect()) == sorted([a, b, c, d])
    assert {(r.doc_id, r.lang) for r in left.filter("doc_id < 0").collect()} == {(-3, "de")}


def test_contaminated_text_leaves_others_of_its_id(spark, tmp_path):
    spark.createDataFrame([(1, prose(1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(5, prose(1), "en"), (5, prose(2), "en"), (None, prose(1), "en")], COLUMNS)
    assert [r.text for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [prose(2)]


def test_encoding_gives_the_texts_back(spark):
    rows = [(1, prose(1), "en"), (2, "", "en"), (3, None, "en")]
    encoded = corpus_pipeline.encode(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert encoded.columns == ["doc_id", "scores", "segmentations", "decoded_crc32"]
    assert {r.doc_id: r.decoded_crc32 for r in encoded.collect()} == {i: zlib.crc32((text or "").encode()) for i, text, _ in rows}


def test_all_stages_in_turn(spark, tmp_path):
    # "grumbleweed" is an invented insult.
    texts = {i: prose(i) + (". You grumbleweed you." if i % 4 == 0 else ".") for i in range(200)}
    copy, near, leaked = prose(1) + ".", prose(2).rsplit(" ", 1)[0] + " other.", " ".join(prose(777).split()[:12]) + " " + prose(778)
    rows = [*texts.items(), (900, copy), (901, near), (902, leaked), (903, None)]
    spark.createDataFrame([(*row, "en") for row in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(777))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the largest id stays, of similar ones the smallest.
    assert left == {i for i in range(200) if i % 4} - {1} | {900, 903}
