import numpy as np
import pytest

from careplan.llm.neighbours import nearest


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        far = sorted((float(np.sqrt(((np.float64(v) - np.float64(vectors[q])) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        out[q] = [i for _, i in far[:k]]
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    made = rng.normal(size=(900, 16)).astype(np.float32)
    made[100:400] = made[100]  # one very common vector
    return {i: made[i] for i in range(900)}


def frame(spark, vectors):
    odd = [(2000, None, 1), (2010, [0.0] * 16, 1), (2020, [1.0] * 15 + [None], 1), (2030, [float("nan")] * 16, 1), (2040, [], 1),
           (2050, [float("inf")] * 16, 1), (2060, [1.0] * 5, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>, shard int")


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_factor_one_is_exact(spark, vectors):
    df = frame(spark, vectors)
    got = found(nearest(df, df.where("vec_id % 10 = 0"), shard_rows=200, block_rows=30, leaf=16))
    assert got == brute(vectors, range(0, 900, 10), 10)


def test_relaxed_search_keeps_most_neighbours(spark, vectors):
    df = frame(spark, vectors)
    got, exact = found(nearest(df, df.where("vec_id % 10 = 0"), factor=1.5, leaf=16)), brute(vectors, range(0, 900, 10), 10)
    assert sum(len(set(got[q]) & set(exact[q])) for q in exact) >= 0.9 * 10 * len(exact)


def test_few_candidates(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0]), (7, [1.0, 5.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(two, two).orderBy("query_id").collect()] == [(0, 1, 7, 3.0), (7, 1, 0, 3.0)]
    assert nearest(two.limit(0), two).count() == 0 == nearest(two, two.limit(0)).count()


def test_a_repeated_row_is_one_query_and_two_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (7, [1.0, 5.0]), (8, [1.0, 9.0])], "vec_id long, embedding array<float>")
    assert found(nearest(rows, rows)) == {0: [7, 8], 7: [0, 0, 8], 8: [7, 0, 0]}
