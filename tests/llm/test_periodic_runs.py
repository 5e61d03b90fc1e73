import random

import numpy as np
import pytest

from careplan.llm import periodic_runs
from careplan.llm.periodic_runs import collapse_runs


def brute(words):
    """Runs by trying every period: stretches in which words that far apart are equal."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                continue
            if i - start >= max(6, 4 * q):
                found.setdefault((start, i - start), q)
            start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def kept(words):
    gone = {i for s, n, q in brute(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    """``texts`` as lists of words."""
    rows = [(i, " \t\n"[i % 3].join(t), "x", 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    for r in collapse_runs(df).collect():
        words = texts[r["doc_id"]]
        assert r["n_words"] == len(words)
        assert [tuple(x) for x in r["runs"]] == brute(words), words
        assert r["collapsed"] == kept(words)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_small_alphabets(spark, letters):
    rng = random.Random(letters)
    check(spark, [[rng.choice("abcde"[:letters]) for _ in range(rng.randrange(60))] for _ in range(400)])


def test_nested_and_neighbouring_runs(spark):
    inner = "x x x x x x y".split()
    check(spark, [inner * 5, inner * 4 + ["x"] * 9, "a b a b a b a b a c".split() * 6, "a b c d".split() * 4 + "b c d".split() * 7])


def test_runs_among_prose(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(900))]
        for _ in range(3):
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 40)
            words[at:at] = [f"w{rng.randrange(300)}" for _ in range(period)] * rng.randrange(2, 9)
        texts.append(words)
    check(spark, texts)


def test_very_long_runs(spark):
    texts = [(0, "so " * 100_000), (1, " ".join(f"w{i % 997}" for i in range(20_000)))]
    one, other = collapse_runs(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in one["runs"] + other["runs"]] == [(0, 100_000, 1), (0, 20_000, 997)]
    assert one["collapsed"] == "so" and len(other["collapsed"].split()) == 997


def test_many_words_before_one_string():
    row = [w for i in range(300) for w in ("|", "0", "|", "0", "|", "0", "|", f"x{i}")]
    words = row + row
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    found = periodic_runs.find_runs(periodic_runs.as_words(data, np.array([0, len(data)])))
    assert [tuple(x) for x in found.tolist()] == brute(words)


def test_odd_rows(spark):
    rows = [(1, None), (None, ""), (None, "a " * 7), (2, " \t\n "), (2, "a a a a a"), (3, "é ü " * 6), (3, "é ü " * 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], len(r["runs"]), r["collapsed"]) for r in collapse_runs(df).collect())
    assert got == [(0, 0, 0, ""), (0, 7, 1, "a"), (1, 0, 0, ""), (2, 0, 0, ""), (2, 5, 0, "a a a a a"),
                   (3, 6, 1, "é ü"), (3, 6, 1, "é ü")]
    assert collapse_runs(df.limit(0)).count() == 0
