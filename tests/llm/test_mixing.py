from collections import defaultdict

import pytest

from careplan.llm.mixing import mix_sources
from corpus import documents, prose


def shares(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by sharing again and again, until no source is over its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, done = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in done]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return done | {s: level * weight[s] for s in open_}
        for s in over:
            done[s] = most * sizes[s]
            left -= done[s]


@pytest.mark.parametrize("docs_per_range", [7, 50_000])
def test_sources_meet_their_targets(spark, docs_per_range):
    texts = [" ".join(prose(i, 1 + i * 7 % 60)) for i in range(300)] + [None, "", " \n", "one"]
    sources = [["a", "b", "Z", None, "é"][min(i % 11, 4)] for i in range(304)]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs, docs_per_range=docs_per_range).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split())
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    assert len(rows) == 304
    for source, target in shares(sizes).items():
        assert taken[source] == pytest.approx(target, abs=1)
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(shares(sizes))
    again = mix_sources(docs.repartition(3), docs_per_range=docs_per_range).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
