import numpy as np

import corpus_pipeline
from careplan.llm.queries import tokenizer
from corpus import documents, prose


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    good = [" ".join(prose(i, 60)) + "." for i in range(120)]
    texts = good + good[:10] + [good[20].replace(" ", "  ")] + [good[i] + " more" for i in range(30, 40)]
    bad = [" ".join(w.upper() + "!!" for w in prose(500 + i, 60)) for i in range(60)]
    sources = [["a", None, "c"][i % 3] for i in range(len(texts + bad) + 2)]
    docs = documents(spark, texts + bad + [None, ""], sources)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1) for i in range(120)] + [(len(texts) + i, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
    assert set(range(len(texts))) <= set(kept["quality"]) and not set(kept["quality"]) & set(range(len(texts), len(texts + bad)))
    with_words = [i for i in kept["exact copies"] if i < len(texts)]
    assert with_words == [i for i in range(len(texts)) if i not in range(120, 130) and i != 20]
    assert [i for i in kept["near copies"] if i < len(texts)] == [i for i in range(120) if i != 20] + [130]
    assert 1.3 * 120 < len(kept["mix"]) < 1.7 * 120

    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizer())
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows if r["start"] == 0) == kept["mix"]
    for r in rows:
        if r["length"] == r["doc_tokens"]:
            assert np.frombuffer(r["ids"], "<u4").tolist() == whole.encode((texts + bad)[r["doc_id"]], add_special_tokens=False).ids + [2]


def test_one_document_of_each_text_stays_whatever_its_id(spark):
    rows = [(None, "no id", "a"), (None, "no  id", "b"), (None, "no id", "a"), (1, "shared", "a"), (1, "other", "a"), (2, "other", "b"),
            (0, "sha red", "a"), (3, None, "a"), (4, " ", None), (4, " ", None), (5, "own", "a"), (None, "own", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(None, "no  id", "b"), (0, "sha red", "a"), (1, "other", "a"), (4, " ", None), (5, "own", "a")}
    assert kept.count() == 5


def test_each_row_is_judged_and_mixed_by_its_own_text(spark, tmp_path):
    good = [" ".join(prose(i, 60)) + "." for i in range(80)]
    bad = [" ".join(w.upper() + "!!" for w in prose(500 + i, 60)) for i in range(80)]
    known = [(i, t) for i, t in enumerate(good[:60] + bad[:60])]
    odd = [(None, good[60]), (None, bad[60]), (7, bad[61]), (200, good[62]), (200, bad[62])]
    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(*r, "a") for r in known + odd], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert {r["text"] for r in kept.collect()} == {*good[:61], good[62]}

    unnamed = spark.createDataFrame([(None, t, "a") for t in good], "doc_id long, text string, source string")
    taken = [r["text"] for r in corpus_pipeline.mix_by_source(spark, unnamed, "").collect()]
    assert len(taken) == 120 and set(taken) == set(good)


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
