import random
import zlib

from careplan.llm.quality import score_quality, tree_rules
from corpus import documents, prose


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    good = [rng.random() < 0.6 for _ in range(600)]
    texts = [(" ".join(prose(i, 80)).capitalize() + ".") if g else rng.choice([
        " ".join(w.upper() + "!!" for w in prose(i, 80)), " | ".join(prose(i, 80)), " ".join(["same"] * 80)])
        for i, g in enumerate(good)] + [None, "", "x" * 100_000]
    labels = spark.createDataFrame(
        [(i, int(g), 0) for i, g in enumerate(good)] + [(600, None, 0)], "doc_id long, quality int, toxic int")
    rows = score_quality(documents(spark, texts), labels).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(603))
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["predicted"] == good[r["doc_id"]] for r in held) > 0.95 * len(held)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)


def test_labels_of_one_kind_and_no_rows(spark):
    docs = documents(spark, ["a", "b", "c", "d", "e"])
    for quality, expected in ((1, 1), (0, 0)):
        labels = spark.createDataFrame([(i, quality) for i in range(5)], "doc_id long, quality int")
        assert {r["predicted"] for r in score_quality(docs, labels).collect()} == {expected}
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(documents(spark, []), none).count() == 0


def test_paths_of_a_printed_tree_become_rules():
    text = """tree
  If (feature 5 <= 0.5)
   If (feature 0 <= 2.0)
    Predict: 0.0
   Else (feature 0 > 2.0)
    Predict: 1.0
  Else (feature 5 > 0.5)
   Predict: 0.0"""
    assert tree_rules(text) == [((5, "<=", 0.5),), ((0, "<=", 2.0), (5, "<=", 0.5)), ((0, ">", 2.0), (5, "<=", 0.5)), ((5, ">", 0.5),)]
