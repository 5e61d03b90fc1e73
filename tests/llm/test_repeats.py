"""Repeated passages and strings against definitions applied literally."""

import random
from collections import Counter

import pytest

from careplan.llm.repeats import Repeats, as_bytes, as_words, grams, window_starts
from careplan.llm.repetitive_text import dictionary_order, remove_repeated_strings
from careplan.llm.substring_dedup import deep_nodes, remove_later_passages
from corpus import documents, prose


def made_up_texts():
    rng = random.Random(3)
    shared = [" ".join(prose(900 + i, 45)) for i in range(4)]
    texts = [None, "", " \t", "one", "same " * 300, "\n".join(["same"] * 90), "x" * 5000, "é" * 400]
    for i in range(120):
        parts = [" ".join(prose(i, rng.randrange(1, 90)))] + [rng.choice(shared) for _ in range(i % 3)]
        rng.shuffle(parts)
        texts.append("  ".join(parts))
    return texts + texts[20:30] + [t[7:] for t in texts[30:40]] + [t.upper() for t in texts[40:44]]


def later_passages(texts, n):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - n + 1):
            window = tuple(words[s:s + n])
            if window in seen:
                gone[s:s + n] = [True] * n
            seen.add(window)
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def repeated_strings(texts, n):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[s:s + n] for t in texts for s in range(len(t) - n + 1))
    out = {}
    for i, t in enumerate(texts):
        gone = [False] * len(t)
        for s in range(len(t) - n + 1):
            if counts[t[s:s + n]] > 1:
                gone[s:s + n] = [True] * n
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("most", [20_000, 2])
def test_words_of_later_passages_go(spark, most):
    texts = made_up_texts()
    rows = remove_later_passages(documents(spark, texts), most_suffixes=most).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == later_passages(texts, 20)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("most", [20_000, 2])
def test_bytes_of_repeated_strings_go(spark, most):
    texts = made_up_texts()
    rows = remove_repeated_strings(documents(spark, texts), most_phrases=most).collect()
    assert {r["doc_id"]: (*tuple(r)[1:4], bytes(r["kept"])) for r in rows} == repeated_strings(texts, 200)


@pytest.mark.parametrize("most", [20_000, 2])
def test_rows_that_repeat_a_document_keep_what_it_keeps(spark, most):
    texts = made_up_texts()
    docs = documents(spark, texts)
    rows = remove_later_passages(docs.unionByName(docs), most_suffixes=most).collect()
    assert Counter(map(tuple, rows)) == {(i, *r): 2 for i, r in later_passages(texts, 20).items()}


@pytest.mark.parametrize("most", [20_000, 1])
def test_different_texts_under_one_id_are_read_apart(spark, most):
    long, short = " ".join(prose(1, 60)), " ".join(prose(2, 30))
    docs = spark.createDataFrame([(1, f"{long} {long}"), (1, short), (2, long)], "doc_id long, text string")
    rows = remove_later_passages(docs, most_suffixes=most).collect()
    assert {tuple(r) for r in rows} == {(1, 120, 60, long), (1, 30, 0, short), (2, 60, 60, "")}
    rows = remove_repeated_strings(docs, most_phrases=most).collect()
    assert {(r["doc_id"], bytes(r["kept"]).decode()) for r in rows} == {(1, " "), (1, short), (2, "")}


@pytest.mark.parametrize("most", [20_000, 1])
def test_texts_without_an_id_come_last(spark, most):
    shared, own, other = (" ".join(prose(i, 40)) for i in range(3))
    docs = spark.createDataFrame([(None, f"{shared} {own}"), (None, other), (5, shared), (None, None)], "doc_id long, text string").coalesce(1)
    rows = remove_later_passages(docs, most_suffixes=most).collect()
    assert {tuple(r) for r in rows} == {(None, 80, 40, own), (None, 40, 0, other), (5, 40, 0, shared), (None, 0, 0, "")}
    rows = remove_repeated_strings(docs, most_phrases=most).collect()
    assert {(r["doc_id"], bytes(r["kept"]).decode()) for r in rows} == {(None, f" {own}"), (None, other), (5, ""), (None, "")}


def test_small_chunks_never_part_a_group(spark):
    texts = made_up_texts()
    docs = documents(spark, texts).selectExpr("doc_id", "cast(coalesce(text, '') as binary) text")
    for units, classes, length, gram in ((as_words, deep_nodes, 20, 6), (as_bytes, dictionary_order, 200, 16)):
        def ranges(chunk):
            found = Repeats(units, classes, length, gram, spare_first=True, chunk=chunk).spans(docs).collect()
            return {r["doc_id"]: {u for s in r["spans"] for u in range(s["first"], s["past"])} for r in found}
        assert ranges(500) == ranges(1 << 22)


def test_repeats_inside_one_text(spark):
    texts = ["w " * 21, "z" * 201, "ab" * 101, " ".join(f"p{i % 7}" for i in range(27))]
    assert {r["doc_id"]: tuple(r)[1:] for r in remove_later_passages(documents(spark, texts)).collect()} == later_passages(texts, 20)
    rows = remove_repeated_strings(documents(spark, texts)).collect()
    assert {r["doc_id"]: (*tuple(r)[1:4], bytes(r["kept"])) for r in rows} == repeated_strings(texts, 200)


def test_empty_table(spark):
    assert remove_later_passages(documents(spark, [])).count() == 0
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def phrases_end_to_end(phrases):
    import numpy as np
    return np.frombuffer(b"".join(phrases), np.uint8), np.cumsum([0, *map(len, phrases)])


@pytest.mark.parametrize("length", [1, 5, 8, 9, 40])
def test_suffixes_of_the_dictionary_are_in_alphabetical_order(length):
    rng = random.Random(length)
    phrases = [bytes(rng.choices(b"ab\xff\0", k=rng.randrange(90))) for _ in range(60)] + [b"a" * 100, b""]
    data, offsets = phrases_end_to_end(phrases)
    texts = as_bytes(data, offsets)
    starts, _ = window_starts(texts.rows, length)
    strings = [data[s:s + length].tobytes() for s in starts]
    ranks = dictionary_order(data, texts, starts, None, length)
    assert [s for _, s in sorted(zip(ranks.tolist(), strings))] == sorted(strings)
    assert len(set(ranks.tolist())) == len(set(strings)) == len(set(zip(ranks.tolist(), strings)))


@pytest.mark.parametrize("depth", [1, 3, 20])
def test_inner_nodes_are_the_repeated_strings(depth):
    import numpy as np
    rng = random.Random(depth)
    phrases = [b" ".join(rng.choices([b"a", b"b", b"cc"], k=rng.randrange(60))) for _ in range(40)] + [b"d " * 50, b"only once"]
    data, offsets = phrases_end_to_end(phrases)
    texts = as_words(data, offsets)
    starts, phrase = window_starts(texts.rows, depth)
    often = np.array([rng.choice([1, 1, 2]) for _ in phrases])[phrase]
    strings = [tuple(texts.hashes[s:s + depth].tolist()) for s in starts]
    counts = Counter()
    for string, n in zip(strings, often.tolist()):
        counts[string] += n
    nodes = deep_nodes(data, texts, starts, often, depth).tolist()
    assert [n >= 0 for n in nodes] == [counts[s] > 1 for s in strings]
    repeated = {(n, s) for n, s in zip(nodes, strings) if n >= 0}
    assert len(repeated) == len({n for n, _ in repeated}) == len({s for _, s in repeated})


def test_gram_hashes_depend_on_content_alone():
    import numpy as np
    for length in (1, 2, 6, 15, 20, 200):
        once = np.random.default_rng(length).integers(0, 1 << 62, 300).astype(np.uint64)
        made = grams(np.concatenate([once, once]), length)
        assert len(made) == 601 - length and (made[:301 - length] == made[300:]).all()
        assert len(set(made.tolist())) == 300
