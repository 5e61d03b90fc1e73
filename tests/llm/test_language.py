import random

import numpy as np

from careplan.llm.language import gram_counts, identify_languages

# invented languages, told apart by their syllables
SYLLABLES = {"de": ["sch", "ein", "ung", "ver"], "en": ["the", "ing", "wh", "ou"], "fr": ["eau", "ç", "oi", "que"]}


def words(lang, seed, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def samples(spark):
    rows = [(words(lang, i), lang, i) for lang in SYLLABLES for i in range(20)] + [(None, "en", 0), ("x", None, 0), ("", "", 0)]
    return spark.createDataFrame(rows, "text string, lang string, host int")


def page(lang, text, other=""):
    return f"<html lang='{lang}'><head><script>if (a < b) {{}}</script></head><body><nav>{other}</nav><p>{text}</p><!-- {other} --></body></html>"


def judged(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x", 7) for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, lang string, share int")
    rows = sorted(identify_languages(table, samples(spark)).collect(), key=lambda r: r["page_id"])
    assert [r["page_id"] for r in rows] == list(range(len(pages)))
    assert all(0 < r["probability"] <= 1 for r in rows)
    return rows


def test_every_kind_of_evidence_counts(spark):
    german = [(f"http://a.site.example/{i}", page("de-AT", words("de", 100 + i), words("en", i, 200))) for i in range(30)]
    french = [(f"http://b.news.fr/{i}", page("fr", words("fr", 100 + i))) for i in range(30)]
    odd = [
        ("http://c.other.example/", page("en", words("fr", 7))),  # long text beats a wrong declaration
        ("http://c.other.example/", "<html lang=fr><p>123</p></html>"),  # only the markup tells
        ("http://a.site.example/x", "<p>123</p>"),  # only the host tells
        ("http://new.site.example/x", None),  # only the domain tells
        ("https://unknown.fr:80/x", ""),  # only the suffix tells
        (None, words("de", 8, 20_000)), (None, None), ("", "<html lang='"), ("//", "<" * 50_000)]
    rows = judged(spark, german + french + odd)
    assert {r["lang"] for r in rows[:30]} == {"de"} and {r["lang"] for r in rows[30:60]} == {"fr"}
    assert [r["lang"] for r in rows[60:66]] == ["fr", "fr", "de", "de", "fr", "de"]
    assert rows[60]["declared_lang"] == "en" and rows[60]["text_lang"] == "fr"
    assert [r["text_lang"] for r in rows[61:65]] == [None] * 4


def test_the_marked_main_part_outweighs_the_rest(spark):
    body = f"<div>{words('fr', 1)}</div><article class='x'><h1>{words('de', 1, 3)}</h1></article><article>{words('de', 2, 3)}</article>"
    row, = judged(spark, [(None, body)])
    assert row["lang"] == row["text_lang"] == "de"


def test_a_marked_part_does_not_silence_the_page(spark):
    french = f"<div>{words('fr', 1)}</div>"
    rows = judged(spark, [(None, f"{french}<article><img src='x.png'></article>"), (None, f"<article><h1>the</h1></article>{french}"),
                          (None, f"<article>{words('en', 1, 8)}</article><main>{words('fr', 2)}</main>")])
    assert [r["text_lang"] for r in rows] == ["fr"] * 3


def test_long_address_suffixes_count(spark):
    german = [(f"http://site{i}.{suffix}/", words("de", i)) for i in range(20) for suffix in ("wales", "xn--p1ai")]
    french = [(None, words("fr", i)) for i in range(60)]
    rows = judged(spark, [*german, *french, ("http://new.wales/", ""), ("http://new.xn--p1ai./", ""), (None, "")])
    assert [r["lang"] for r in rows[-3:]] == ["de", "de", "fr"]


def test_a_page_does_not_support_itself_through_its_host(spark):
    alone, same = judged(spark, [("http://a.example/", page("xx", "the")), (None, page("xx", "the"))])
    assert abs(alone["probability"] - same["probability"]) < 0.05


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert identify_languages(none, samples(spark)).count() == 0
    one = spark.createDataFrame([(1, None, page("en", "the"))], none.schema)
    row, = identify_languages(one, samples(spark).limit(0)).collect()
    assert (row["page_id"], row["lang"], row["probability"], row["declared_lang"]) == (1, None, None, "en")


def test_long_texts_are_counted_whole():
    text = "abc " * 400_000
    counts = gram_counts(text)
    assert counts.sum() == len(text) - 1 and np.count_nonzero(counts) == 4
