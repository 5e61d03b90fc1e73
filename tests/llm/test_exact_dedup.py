from collections import defaultdict
import re

from pyspark.sql import functions as F

from careplan.llm.exact_dedup import find_copies
from corpus import documents

TEXTS = ["a b", "ab", " a\tb\n", "a c", None, "", " \x0b\x0c\r", "a b", "é", "a b", "x" * 200_000, "x" * 200_000 + " "]


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}


def found(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in df.collect()}


def test_longest_original_then_smallest_id_stays(spark):
    assert found(find_copies(documents(spark, TEXTS))) == expected(TEXTS)


def test_different_texts_with_one_digest_stay_apart(spark):
    clashing = find_copies(documents(spark, TEXTS), digest=lambda c: F.substring(F.sha2(F.encode(c, "UTF-8"), 256), 1, 0))
    assert found(clashing) == expected(TEXTS)


def test_empty_table_and_repeated_rows(spark):
    assert find_copies(documents(spark, [])).count() == 0
    one = documents(spark, ["a"])
    assert [tuple(r)[:4] for r in find_copies(one.union(one)).collect()] == [(0, 0, 2, True)] * 2
