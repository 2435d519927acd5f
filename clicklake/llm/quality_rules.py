"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose the rules: every path from a root down to a node is a
conjunction of bounds on statistics. A logistic regression with a lasso penalty
keeps the few that matter. What is left is one Spark column expression, so
scoring runs where the text is read and needs no model object on executors.
"""

from __future__ import annotations

import os
import re
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.stored import stored

KEEP_FROM = 0.7
_TREES = 12
_DEPTH = 3
_LASSO = 0.002
_SEED = 7

# Signs whose share of a text is measured, by statistic.
_SIGNS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#$%&*<>{}[]\\^~=+_@/",
    "bars": "|",
    "shouts": "!?",
    "stops": ".,;:",
    "lines": "\n",
}


def statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a whole text; null and empty texts give zeros."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text).cast("double")
    words = F.split(text, r"[\x20\x09-\x0D]+")
    count = F.size(words).cast("double")
    share = {name: (size - F.char_length(F.translate(text, signs, ""))) / F.greatest(size, F.lit(1.0)) for name, signs in _SIGNS.items()}
    return share | {
        "length": F.log1p(size),
        "word_length": size / count,
        "distinct_words": F.when(size > 0, F.size(F.array_distinct(words)) / count).otherwise(0.0),
    }


@dataclass(frozen=True)
class Bound:
    """One condition on a statistic."""

    name: str
    above: bool
    value: float

    def holds(self) -> Column:
        return F.col(self.name) > self.value if self.above else F.col(self.name) <= self.value


Conjunction = tuple[Bound, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the log-odds where none holds."""

    base: float
    weights: dict[Conjunction, float]

    def score(self) -> Column:
        """Probability of good quality, from columns named like the statistics."""
        terms = [F.when(_all(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.base))))


def _all(rule: Conjunction) -> Column:
    return reduce(Column.__and__, (bound.holds() for bound in rule))


def tree_paths(description: str, names: list[str]) -> set[Conjunction]:
    """The path to every node below the root, read from a tree's printed form."""
    paths: set[Conjunction] = set()
    path: list[tuple[int, Bound]] = []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", description, re.MULTILINE):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), Bound(names[int(feature)], sign == ">", float(value))))
        paths.add(tuple(bound for _, bound in path))
    return paths


def fit(examples: DataFrame, names: list[str]) -> RuleEnsemble:
    """Learn from rows of statistics with a ``label`` of 0 or 1.

    Without both labels every text gets the same score: 1 where nothing is
    labelled bad, 0 where nothing is labelled good.
    """
    classes = {row.label for row in examples.select("label").distinct().collect()}
    if len(classes) < 2:
        return RuleEnsemble(-20.0 if classes == {0} else 20.0, {})
    label = F.col("label").cast("double").alias("label")
    rows = examples.select(label, array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=_TREES, maxDepth=_DEPTH, seed=_SEED, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(tree_paths(tree.toDebugString, names) for tree in forest.trees)), key=str)
    held = array_to_vector(F.array(*(_all(rule).cast("double") for rule in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=_LASSO, maxIter=50).fit(examples.select(label, held.alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text), held_out, score and predicted for documents (doc_id, text).

    Learns from labels (doc_id, quality) of documents that are not held out;
    ids, languages and sources take no part. Every row gives one row. A document
    labelled twice counts with its lowest label; null labels are left out.
    """
    measured = statistics(F.col("text"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), *(c.alias(f"stat_{n}") for n, c in measured.items()))
    rows = stored(rows.withColumn("held_out", held_out(F.col("doc_id"))), "text-statistics")
    names = [f"stat_{n}" for n in measured]
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    examples = stored(rows.where("not held_out").join(known, "doc_id").select("label", *names), "quality-examples")
    found = rows.withColumn("score", fit(examples, names).score())
    return found.select("doc_id", "text_key", "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels table.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7).
    """
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return scored(docs, labels).drop("text_key")
