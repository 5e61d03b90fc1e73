import numpy as np
import pytest

from careplan.llm.inner_products import best_matches


def brute(vectors, queries, k, scale=64):
    whole = {i: [int(np.floor(float(x) * scale)) for x in v] for i, v in vectors.items()}
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def frame(spark, vectors):
    odd = [(2000, None, 1), (2010, [1.0] * 7 + [None], 1), (2020, [float("nan")] * 8, 1), (2030, [], 1), (2040, [float("-inf")] * 8, 1),
           (None, [9.0] * 8, 1)]
    return spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>, score int")


@pytest.mark.parametrize("cells", [1, 4, 32])
def test_nothing_is_missed(spark, cells):
    made = np.random.default_rng(3).normal(size=(700, 8))
    made[100:300] = made[100]  # one very common vector
    made[300] = 0
    vectors = {i: made[i].tolist() for i in range(700)}
    df = frame(spark, vectors)
    got = found(best_matches(df, df.where("vec_id % 10 = 0"), cells=cells, shard_rows=150, block_rows=20))
    assert got == brute(vectors, range(0, 700, 10), 20)


def test_numbers_too_large_for_doubles(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=8) * 10.0 ** rng.integers(0, 8)).tolist() for i in range(120)}
    df = frame(spark, vectors)
    assert found(best_matches(df, df.where("vec_id < 12"), k=5)) == brute(vectors, range(12), 5)
    huge = spark.createDataFrame([(1, [1e18]), (2, [1e18]), (3, [-1e18])], "vec_id long, embedding array<double>")
    assert found(best_matches(huge, huge))[1] == [(2, 2 ** 63 - 1), (3, -2 ** 63)]


def test_repeated_and_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (7, [1.0, 5.0]), (8, [3.0])], "vec_id long, embedding array<float>")
    assert found(best_matches(rows, rows)) == {0: [(7, 64 * 64 * 11)], 7: [(0, 64 * 64 * 11)] * 2}
    assert best_matches(rows.limit(0), rows).count() == 0 == best_matches(rows, rows.limit(0)).count()
