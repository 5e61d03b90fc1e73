"""Classes of near copies against a comparison of all pairs."""

import random

import pytest

from careplan.llm.components import smallest_reachable
from careplan.llm.shingle_join import ShingleJoin
from corpus import documents, prose


def classes(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def made_up_texts():
    rng = random.Random(4)
    common = " ".join(prose(77, 60))
    texts = [None, "", " \n", "one two", "One  two", "two one", "é É", "é é", "É É", "a b c d e", "A B C D E", "a b c d e f"]
    for i in range(60):
        words = prose(i, rng.randrange(30, 400))
        texts.append(" ".join(words) + (" " + common if i % 2 else ""))
        for _ in range(i % 6):  # chains of ever more changes, many near the border of a link
            words = list(words)
            for _ in range(rng.randrange(1, 1 + len(words) // 35 + 1)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words) + (" " + common if i % 2 else ""))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("common, most_members", [(500, 1000), (10, 2)])
def test_no_link_is_missed(spark, common, most_members):
    texts = made_up_texts()
    rows = ShingleJoin(common=common, most_members=most_members).classes(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == classes(texts)


def test_large_clusters_of_equal_and_near_copies(spark):
    """One cluster over many groups' parts, with members that link only with few others."""
    rng, words = random.Random(8), prose(1, 200)
    texts = [" ".join(words)] * 15
    for i in range(80):
        copy = list(words)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(len(copy))] = f"n{i}"
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = ShingleJoin(most_members=3).classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == classes(texts)


def test_missing_and_repeated_ids(spark):
    a, b, c = (" ".join(prose(i, 50)) for i in range(3))
    rows = [(None, a), (None, a), (3, a), (5, a), (5, b), (5, c), (8, b), (8, b), (9, c), (4, "x " * 200_000), (6, "x " * 300_000), (7, None)]
    found = ShingleJoin().classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    joined = {i: 3 for i in (3, 5, 8, 9)} | {None: None, 4: 4, 6: 4, 7: 7}
    assert len(found) == len(rows) and all(r["component_id"] == joined[r["doc_id"]] for r in found)
    assert {r["n_shingles"] for r in found if r["doc_id"] in (4, 6)} == {1}


def test_empty_table(spark):
    assert ShingleJoin().classes(documents(spark, [])).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 300)] + [(299, 50), (7, 7), (500, 400)]
    got = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 50 for i in [50, *range(100, 300)]} | {400: 400, 500: 400}
