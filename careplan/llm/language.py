"""Language identification of web pages from several kinds of evidence."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged
from careplan.session import broadcast_if_small

GRAMS = 1 << 16  # hash values that letter trigrams share
STRETCH = 1 << 20
NOT_TEXT = r"(?is)<!--.*?-->|<(script|style|nav|header|footer|aside|noscript)\b.*?</\1\s*>|<[^>]*>"
MAIN_PARTS = [rf"(?is)<{tag}\b[^>]*>(.*)</{tag}\s*>" for tag in ("main", "article")]  # the first that a page has counts
REST_WEIGHT = 0.25  # of the text around a page's main part
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of letters, spaces included, occurs in the whole text."""
    letters = np.frombuffer(f" {NOT_LETTERS.sub(' ', html.unescape(text).lower()).strip()} ".encode("utf-32-le"), "<u4")
    counts = np.zeros(GRAMS, np.int64)
    for at in range(0, len(letters) - 2, STRETCH):
        part = letters[at:at + STRETCH + 2]
        mixed = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31) + part[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(16), minlength=GRAMS)
    return counts


def learn_grams(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``samples`` (``text, lang``), in order, and the log probability of each trigram in each.

    All samples count. Rows without text or language are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                found[lang] = found.get(lang, 0) + gram_counts(text.as_py())
            for lang, counts in found.items():
                grams = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts[grams]})

    rows = samples.select(samples["text"].alias("text"), F.lower(F.trim(samples["lang"])).alias("lang")).where("text <> '' AND lang <> ''")
    seen = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(seen["lang"].unique())
    counts = np.full((len(languages), GRAMS), 0.5)
    counts[np.searchsorted(languages, seen["lang"]) if languages else [], seen["gram"].astype(int)] += seen["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, logs: np.ndarray, most_grams: int) -> DataFrame:
    """Replace ``text`` and ``main``, a part of it, by ``seen``, the log likelihood of the whole text in each language.

    Neighbouring trigrams depend on each other, so that their sum would silence all other
    evidence. A text therefore weighs as much as ``most_grams`` average trigrams of its own, or fewer if it is shorter.
    The main part and the rest are weighed each for itself, the rest by ``REST_WEIGHT`` if the main part has letters.
    """
    shared = pages.sparkSession.sparkContext.broadcast(logs)

    def weighed(counts: np.ndarray) -> np.ndarray:
        grams = np.flatnonzero(counts)
        total = counts.sum()
        return (shared.value[:, grams] @ counts[grams]) * (min(total, most_grams) / max(total, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for text, main in zip(batch["text"], batch["main"]):
                counts = gram_counts(text.as_py())
                marked = gram_counts(main.as_py()) if len(main.as_py()) else None
                if marked is None or not marked.any():
                    seen.append(weighed(counts))
                else:
                    seen.append(weighed(marked) + REST_WEIGHT * weighed(np.maximum(counts - marked, 0)))
            kept = [name for name in batch.schema.names if name not in ("text", "main")]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], pa.array(seen, pa.list_(pa.float64()))], names=[*kept, "seen"])

    kept = pages.drop("text", "main")
    return pages.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in kept.dtypes) + ", seen array<double>")


def shares(logs: Column) -> Column:
    """Log weights as probabilities that add up to 1."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def plus(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def sums(column: str, size: int) -> Column:
    """The sums of an array column, place by place."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def with_sign(pages: DataFrame, sign: str, languages: list[str], trust: float, weight: float) -> DataFrame:
    """Add to ``seen`` how likely each language's pages carry the page's ``sign``, such as a language code or an address suffix.

    The likelihoods are counted over all pages, each page counting for each language as much as
    its text supports it. Before any page is counted, a language is taken to carry its own code with
    probability ``trust``, on ``weight`` imagined pages. A page without the sign keeps its ``seen``.
    """
    n = len(languages)
    counted = staged(pages.where(F.col(sign).isNotNull()).groupBy(sign).agg(sums("share", n).alias("counts")), "sign-languages")
    total = counted.agg(sums("counts", n).alias("total")).first()["total"]
    likely = F.array(*[
        F.log((F.col("counts")[i] + weight * F.when(F.col(sign) == lang, trust).otherwise((1 - trust) / n)) / ((total[i] or 0.0) + weight))
        for i, lang in enumerate(languages)])
    found = broadcast_if_small(counted.select(F.col(sign).alias("code"), likely.alias("likely")))
    return (pages.join(found, F.col(sign) == F.col("code"), "left")
            .withColumn("seen", F.when(F.col("code").isNull(), F.col("seen")).otherwise(plus(F.col("seen"), F.col("likely"))))
            .drop("code", "likely"))


def host_counts(pages: DataFrame, n: int, salts: int) -> DataFrame:
    """For each host the sums of its pages' shares, and those of its domain; one row for each salt."""
    hosts = staged(pages.where("host IS NOT NULL").groupBy("host").agg(sums("share", n).alias("on_host"))
                   .withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0)), "host-languages")
    domains = hosts.groupBy("domain").agg(sums("on_host", n).alias("on_domain"))
    return (hosts.join(domains, "domain").drop("domain").withColumnRenamed("host", "counted_host")
            .withColumn("counted_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))


def identify_languages(pages: DataFrame, samples: DataFrame, most_grams: int = 60, host_weight: float = 5.0,
                       salts: int = 16) -> DataFrame:
    """Tell each page's language by Bayes' rule from its text, markup, address and host.

    * text: trigrams of letters, learnt from all ``samples`` (``text, lang``);
      all but navigation, scripts and the like is read, and where a page marks its main part (``main``, or else ``article``), the rest weighs less;
    * markup: the language that the ``html`` element declares;
    * address: the suffix of the host name, its whole last label;
    * host: the languages of the host's other pages, smoothed towards those of its domain (the
      last two labels), and these towards all pages. ``host_weight`` is the number of pages that each prior counts for.

    Missing evidence leaves the rest to decide: a null or empty ``html`` or ``url`` is no error. Equal
    probabilities go to the language that comes first in the alphabet. Rows that repeat a
    ``page_id`` are judged each for itself, and columns other than ``page_id, url, html`` are ignored.
    Without samples, languages and probabilities are null. An empty table gives an empty result.

    Returns ``page_id, lang, probability, text_lang, declared_lang``; ``text_lang`` is what the text alone says, null without letters.
    """
    languages, logs = learn_grams(samples)
    n = len(languages)
    page, url = F.coalesce(pages["html"], F.lit("")), F.lower(pages["url"])

    def code(column: Column, pattern: str) -> Column:
        return F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))

    host = code(url, r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)")
    main = F.coalesce(*[F.nullif(F.regexp_extract(page, part, 1), F.lit("")) for part in MAIN_PARTS], F.lit(""))
    rows = pages.select(pages["page_id"].alias("page_id"), host.alias("host"), code(host, r"\.([^.\d][^.]*)\.?$").alias("suffix"),
                        code(page, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])").alias("declared_lang"),
                        F.regexp_replace(page, NOT_TEXT, " ").alias("text"), F.regexp_replace(main, NOT_TEXT, " ").alias("main"))
    if not n:
        none = F.lit(None).cast("string")
        return rows.select("page_id", none.alias("lang"), none.cast("double").alias("probability"), none.alias("text_lang"), "declared_lang")
    names = F.array(*map(F.lit, languages))

    def likeliest(shared: str) -> Column:
        return F.element_at(names, F.array_position(shared, F.array_max(shared)).cast("int"))

    read = staged(text_evidence(rows, logs, most_grams).withColumn("share", shares(F.col("seen"))), "page-evidence")
    text_lang = F.when(F.array_max("seen") > F.array_min("seen"), likeliest("share"))
    signed = with_sign(read.withColumn("text_lang", text_lang), "declared_lang", languages, trust=0.9, weight=10.0)
    signed = with_sign(signed, "suffix", languages, trust=0.5, weight=10.0)
    signed = staged(signed.withColumn("share", shares(F.col("seen"))), "page-languages")

    everywhere = signed.agg(sums("share", n).alias("total")).first()["total"]
    everywhere = [x or 0.0 for x in everywhere]
    general = F.array(*[F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere])

    def smoothed(counted: str, prior: Column) -> Column:
        """The shares among the other pages counted, with ``prior`` as further ``host_weight`` pages."""
        others = F.zip_with(F.coalesce(counted, F.col("share")), "share", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        total = F.aggregate(others, F.lit(host_weight), lambda a, b: a + b)
        return F.zip_with(others, prior, lambda a, p: (a + host_weight * p) / total)

    salted = signed.withColumn("salt", F.pmod(F.xxhash64("page_id", "seen"), F.lit(salts)))
    hosts = host_counts(signed, n, salts)
    joined = salted.join(hosts, (F.col("host") == F.col("counted_host")) & (F.col("salt") == F.col("counted_salt")), "left")
    prior = smoothed("on_host", smoothed("on_domain", general))
    return (joined.withColumn("prior", prior)
            .withColumn("share", shares(F.zip_with("seen", "prior", lambda a, p: a + F.log(p))))
            .select("page_id", likeliest("share").alias("lang"), F.array_max("share").alias("probability"), "text_lang", "declared_lang"))
