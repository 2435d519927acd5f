"""URL filter: rules by host and path, and two character models for the rest.

URLs that a rule accepts or rejects train a character model each. A model's
probability of the next character blends contexts of every length up to four
characters, each longer one counting as far as it has been seen. A URL without
a rule is judged by the difference of its log-likelihoods per character under
the two models, against a threshold calibrated on ruled URLs held out of training.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.stored import stored

ORDER = 5
_BACKOFF_WEIGHT = 4.0
_START = "\u0002"
_END = "\u0003"
_HELD_OUT_OF_TEN = 2
_SCORE_STEP = 0.02
_SCORE_LIMIT = 5.0
_FREQUENT_PARTS = 100_000


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, for paths that start as the rule's does."""

    allow: bool
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


RULES = (
    Rule(True, "com/"), Rule(False, "example.com/en/"), Rule(True, "www.example.com/en/"), Rule(False, "net/es/"), Rule(False, "net/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits; null where none does."""
    ordered = sorted(rules, key=lambda r: -len(r.pattern))
    pick = lambda value: F.coalesce(*(F.when(r.fits(host, path), F.lit(value(r))) for r in ordered), F.lit(None).cast("string"))
    return pick(lambda r: r.pattern), pick(lambda r: "allow" if r.allow else "block")


def _grams(body: Column) -> Column:
    """For each character of the text and its end, the character with the ORDER - 1 before it."""
    padded = F.concat(F.lit(_START * (ORDER - 1)), body, F.lit(_END))
    # each match takes one character and looks ahead, so the time grows with the length and not with its square
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))."), F.lit(1))


def character_scores(grams: DataFrame) -> DataFrame:
    """(gram, score) for counted grams (gram, accepted, rejected): log-ratio of the last character's probabilities.

    Each order's probability is its count plus the next shorter order's
    probability at a fixed weight, so grams of unseen contexts fall back smoothly.
    """
    sides = ("accepted", "rejected")
    signs = grams.select(F.right("gram", F.lit(1)).alias("tail")).distinct().withColumns({f"p_{s}": F.lit(1 / 256) for s in sides})
    shorter = signs.select(F.lit("").alias("tail"), *(f"p_{s}" for s in sides)).distinct()
    for order in range(1, ORDER + 1):
        own = grams.groupBy(F.right("gram", F.lit(order)).alias("gram")).agg(*(F.sum(s).alias(s) for s in sides))
        own = own.withColumns({"context": F.expr(f"left(gram, {order - 1})"), "tail": F.right("gram", F.lit(order - 1))})
        context = own.groupBy("context").agg(*(F.sum(s).alias(f"all_{s}") for s in sides))
        blended = {f"q_{s}": (F.col(s) + _BACKOFF_WEIGHT * F.col(f"p_{s}")) / (F.col(f"all_{s}") + _BACKOFF_WEIGHT) for s in sides}
        shorter = own.join(context, "context").join(shorter, "tail").select("gram", *(v.alias(k) for k, v in blended.items()))
        shorter = shorter.toDF("tail", *(f"p_{s}" for s in sides))
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("score"))


def mean_scores(grams: DataFrame, model: DataFrame) -> DataFrame:
    """(body_id, score): the mean score of each body's grams, for ``grams`` (body_id, gram) and ``model`` (gram, seen, score).

    A gram that makes up at least one in ``_FREQUENT_PARTS`` of all gets its score
    from a broadcast table, which by that rule has no more than ``_FREQUENT_PARTS``
    rows. So no key of the shuffled join is a hot one, however common ``.com/`` is.
    """
    total = model.agg(F.sum("seen")).first()[0] or 0
    frequent = F.col("seen") * _FREQUENT_PARTS >= total
    common = model.where(frequent).select("gram", "score")
    marked = grams.join(F.broadcast(common), "gram", "left")
    rare = marked.where("score IS NULL").drop("score").join(model.where(~frequent).select("gram", "score"), "gram")
    sums = [part.groupBy("body_id").agg(F.sum("score").alias("total"), F.count("*").alias("n")) for part in (marked.where("score IS NOT NULL"), rare)]
    return sums[0].unionByName(sums[1]).groupBy("body_id").agg((F.sum("total") / F.sum("n")).alias("score"))


def calibrated_threshold(scores: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs (score, accepted, rejected), each side weighing the same.

    Reads one count per step of a fixed scale. 0 where a side is missing.
    """
    step = F.round(F.greatest(F.lit(-_SCORE_LIMIT), F.least(F.lit(_SCORE_LIMIT), F.col("score"))) / _SCORE_STEP).cast("int")
    rows = sorted(scores.groupBy(step.alias("step")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r")).collect())
    all_a, all_r = (sum(row[i] for row in rows) for i in (1, 2))
    if not all_a or not all_r:
        return 0.0
    best, threshold, below_a, below_r = 1.0, 0.0, 0, 0
    for row, after in zip(rows, rows[1:]):
        below_a, below_r = below_a + row.a, below_r + row.r
        if below_r / all_r + 1 - below_a / all_a > best:
            best, threshold = below_r / all_r + 1 - below_a / all_a, (row.step + after.step) / 2 * _SCORE_STEP
    return threshold


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row's key columns with host, path, rule, verdict and score, for ``pages`` (page_id, url).

    verdict is the longest fitting rule's, else ``allow`` where the score
    reaches the threshold and ``block`` elsewhere. Every row gives one row;
    null URLs and URLs without ``://`` are judged as empty ones.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parted.withColumns({"rule": rule, "ruled": verdict, "body": F.concat("host", "path")})

    count = lambda value: F.sum((F.coalesce("ruled", F.lit("")) == value).cast("long"))
    bodies = ruled.groupBy("body").agg(count("allow").alias("accepted"), count("block").alias("rejected"))
    held = F.pmod(F.xxhash64("body"), F.lit(10)) < _HELD_OUT_OF_TEN
    bodies = stored(bodies.withColumns({"held": held, "body_id": F.monotonically_increasing_id()}), "url-bodies")
    grams = bodies.select("body_id", "accepted", "rejected", "held", F.explode(_grams(F.col("body"))).alias("gram"))
    learned = {s: F.sum(F.when(F.col("held"), 0).otherwise(F.col(s))).alias(s) for s in ("accepted", "rejected")}
    counted = stored(grams.groupBy("gram").agg(*learned.values(), F.count("*").alias("seen")), "url-grams")
    model = stored(character_scores(counted).join(counted.select("gram", "seen"), "gram"), "url-model")
    scored = stored(bodies.join(mean_scores(grams.select("body_id", "gram"), model), "body_id"), "url-scores")
    threshold = calibrated_threshold(scored.where("held"))

    judged = ruled.join(scored.select("body", "score"), "body")
    by_score = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL; columns as in :func:`judge_urls`."""
    return judge_urls(spark.read.parquet(os.path.join(sf_dir, "pages.parquet")))
