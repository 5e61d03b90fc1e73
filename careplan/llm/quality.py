"""A text quality classifier made of few readable rules."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged

STATISTICS = ["n_chars", "n_words", "word_chars", "distinct_words", "distinct_lines",
              "upper", "digits", "symbols", "marks", "stops"]


def row_key(docs: DataFrame) -> Column:
    """A hash of ``doc_id`` and text, to tell rows apart that have no ``doc_id`` or share one."""
    return F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit("")))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and the statistics of each whole text; a null text counts as empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].alias("doc_id"), row_key(docs).alias("row_key"), text.alias("text")).select(
        "doc_id", "row_key", "text", F.length("text").alias("n"),
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.split("text", "\n").alias("lines"))

    def share(kept_out: str) -> Column:
        """The share of characters that stay when those of the pattern are deleted."""
        return F.length(F.regexp_replace("text", kept_out, "")) / F.greatest("n", F.lit(1))

    n_words = F.greatest(F.size("words"), F.lit(1))
    return rows.select(
        "doc_id", "row_key", F.col("n").cast("double").alias("n_chars"), F.size("words").cast("double").alias("n_words"),
        (F.col("n") / n_words).alias("word_chars"),
        (F.size(F.array_distinct("words")) / n_words).alias("distinct_words"),
        (F.size(F.array_distinct("lines")) / F.size("lines")).alias("distinct_lines"),
        share(r"[^\p{Lu}]+").alias("upper"), share(r"[^\p{N}]+").alias("digits"),
        share(r"[\p{L}\p{N}\s.,;:'?()\-]+").alias("symbols"), share(r"[^,;:'?()\-]+").alias("marks"),
        share(r"[^.]+").alias("stops"))


def tree_rules(tree_text: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path of a printed decision tree, inner ends too, as conditions on statistics.

    A condition is ``(feature, "<=" or ">", threshold)``.
    """
    rules, path = [], []
    for line in tree_text.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.append(tuple(sorted({step[1] for step in path})))
    return rules


def rule_column(rule: tuple[tuple[int, str, float], ...]) -> Column:
    """A rule as a column that is 1.0 where all its conditions hold, else 0.0."""
    return F.expr(" AND ".join(f"{STATISTICS[i]} {sign} {threshold!r}D" for i, sign, threshold in rule)).cast("double")


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001,
              seed: int = 5) -> tuple[float, list[tuple[float, tuple]]]:
    """Learn a sparse set of weighted rules from ``STATISTICS`` and a 0/1 ``label``.

    Paths of a random forest are the candidates; a logistic regression with a lasso
    penalty leaves most of them at weight 0. Returns the intercept and the rules kept.
    With labels of one kind only, or none, there are no rules.
    """
    ones, rows = labelled.agg(F.sum("label"), F.count("label")).first()
    if not rows or ones in (0, rows):
        return (0.0 if not rows else 4.0 if ones else -4.0), []
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="statistics").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(labelled))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    held = labelled.select("label", array_to_vector(F.array(*[rule_column(r) for r in rules])).alias("rules"))
    model = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held)
    return model.intercept, [(w, r) for w, r in zip(model.coefficients.toArray().tolist(), rules) if w]


def score_column(intercept: float, rules: list[tuple[float, tuple]]) -> Column:
    """The rules as one column expression: the probability of label 1."""
    total = F.lit(intercept)
    for weight, rule in rules:
        total = total + F.lit(weight) * rule_column(rule)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 40_000) -> DataFrame:
    """Score every document's quality, learning from the labels that are not held out.

    Labels whose CRC-32 of the ``doc_id`` written as text leaves 1 when divided by 3 are
    held out and never learnt from. Of the others, the rules are fitted on at most about
    ``most_labelled`` rows, drawn by hash. Only statistics of the text are scored. Null
    labels are ignored; null and empty texts get a score like any other; rows that repeat a
    ``doc_id`` are scored each for itself. An empty table gives an empty result.

    Returns ``doc_id, held_out, score, predicted, row_key``.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    statistics = staged(text_statistics(docs), "text-statistics")
    known = (labels.select(labels["doc_id"].alias("doc_id"), labels["quality"].cast("double").alias("label"))
             .where(F.col("label").isNotNull() & ~held_out))
    share = min(1.0, most_labelled / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = staged(statistics.join(drawn, "doc_id"), "labelled-statistics")
    score = score_column(*fit_rules(labelled))
    return (statistics.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), "row_key")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "row_key"))
