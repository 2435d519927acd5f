"""URL filter, page texts, quality classifier and the corpus pipeline."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklake.llm import html_text, quality_rules, url_filter


def test_urls_by_rule_and_score(spark):
    # Made-up URLs.
    rows = [(i, f"https://site{i}.example.com/de/page{i}") for i in range(60)] + [(100 + i, f"http://bad{i}.example.net/fr/x?q={i}") for i in range(60)]
    odd = [
        (200, "HTTP://WWW.Example.com/en/1"), (201, "https://m.example.com/en/1#a"), (202, "ftp://notexample.com/en/"), (203, "https://example.com"),
        (204, None), (205, "no scheme"), (206, "https://bad7.example.org/fr/x"), (207, "https://site7.example.org/de/page7"), (None, "https://a.net/es/"), (208, ""),
    ]
    frame = spark.createDataFrame(rows + odd, "page_id long, url string").withColumn("host", F.lit(1))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(frame).collect()}
    assert found[200] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[201] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert found[202][2:] == ("com/", "allow") and found[203][:3] == ("example.com", "", None)
    assert found[204][:3] == found[205][:3] == ("", "", None) and found[None][2:] == ("net/es/", "block")
    assert found[206][2:] == (None, "block") and found[207][3] == "allow"
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def _plain_scores(bodies: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Mean log-ratio per character under the two blended models that count every body."""
    counts: dict[tuple[int, str], float] = Counter()
    grams = {b: [("\2" * 4 + b + "\3")[i : i + 5] for i in range(len(b) + 1)] for b in bodies}
    for body, sides in bodies.items():
        for gram in grams[body]:
            for side, n in enumerate(sides):
                for order in range(6):
                    counts[side, gram[5 - order :]] += n
                    counts[side, "before", order, gram[5 - order : 4] if order else ""] += n

    def chance(side: int, gram: str) -> float:
        if not gram:
            return 1 / 256
        return (counts[side, gram] + 4 * chance(side, gram[1:])) / (counts[side, "before", len(gram), gram[:-1]] + 4)

    return {b: sum(math.log(chance(0, g) / chance(1, g)) for g in grams[b]) / len(grams[b]) for b in bodies}


@pytest.mark.parametrize("parts", [1, 50, 100_000])
def test_url_scores_equal_plain_models(spark, monkeypatch, parts):
    monkeypatch.setattr(url_filter, "_HELD_OUT_OF_TEN", 0)
    monkeypatch.setattr(url_filter, "_FREQUENT_PARTS", parts)
    # Made-up hosts; the last three have no rule.
    accepted, rejected, others = [f"a{i}.com/x/{i}" for i in range(9)], [f"b{i}.net/es/{i}é😀" for i in range(7)], ["a1.org/x", "b.org/es/", "ü.org"]
    urls = [(i, "http://" + b) for i, b in enumerate([*accepted, *accepted[:2], *rejected, *others])]
    want = _plain_scores({b: (accepted.count(b) + (b in accepted[:2]), rejected.count(b)) for b in {*accepted, *rejected, *others}})
    got = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()
    assert len(got) == len(urls)
    assert all(r["score"] == pytest.approx(want[r["host"] + r["path"]]) for r in got)


def test_very_long_url(spark):
    # Made-up URLs.
    rows = [(1, "http://a.org/" + "ab/c" * 50_000), (2, "http://b.com/x"), (3, "http://c.net/es/y")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert {r["page_id"]: len(r["path"]) for r in found} == {1: 200_001, 2: 2, 3: 5}


def test_page_texts(spark):
    menu = "Home About Contact Shop News Login Help Terms"
    # Made-up pages.
    pages = [
        (1, "http://a.x/1", f"<div>{menu}</div><p>First own text.</p>"),
        (2, "http://a.x/2", f"<nav>{menu}</nav><article><h1>T&amp;t</h1><p>a<b>b</b>\n c<aside>no</aside><div class='comments'><article class=comment>hi</article></div></article>"),
        (3, "http://b.x/1", f"<div>{menu}</div><p>Other host.</p>"),
        (4, None, None), (5, "http://a.x/5", ""), (6, "http://a.x/6", "<script>var t='</p>';</script><p>cut <b>of"), (1, "http://a.x/1", f"<div>{menu}</div><p>First own text.</p>"),
        (7, "http://a.x/7", "<div class=ad>never closed<article>kept</article>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = sorted((r["page_id"], r["text"]) for r in html_text.main_texts(frame).collect())
    assert found == [(1, "First own text."), (1, "First own text."), (2, "T&t ab c"), (3, f"{menu} Other host."), (4, ""), (5, ""), (6, "cut of"), (7, "kept")]
    assert html_text.main_texts(frame.limit(0)).count() == 0


def test_article_blocks_named_like_furniture_stay():
    page = ("<article><p class='notice-period'>One month.</p><h2 id='share-prices'>Shares</h2><div class='related-story'>More.</div>"
            "<div class='box ad'>Buy!</div></article>")
    assert html_text.page_text(page)[0] == "One month. Shares More."


def test_sentences_of_a_few_pages_stay(spark):
    menu = "Home About Contact Shop News Login Help Terms"
    quote = "A sentence of ten words that two of them quote."
    # Made-up pages.
    texts = [" ".join(f"own{i}x{k}" for k in range(9)) + f" {quote}" * (i < 2) for i in range(8)]
    frame = spark.createDataFrame([(i, f"http://a.x/{i}", f"<div>{menu}</div><p>{t}</p>") for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert sorted((r["page_id"], r["text"]) for r in html_text.main_texts(frame).collect()) == list(enumerate(texts))


@pytest.fixture(scope="module")
def small(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


def test_quality_on_held_out_documents(spark, small):
    labels = spark.read.parquet(os.path.join(small, "labels.parquet")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = quality_rules.document_quality(spark, small).where("held_out").join(labels, "doc_id")
    right, total = judged.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 50 and right / total >= 0.95


def test_quality_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None), (2, "")], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    assert {r["predicted"] for r in quality_rules.scored(docs, labels([])).collect()} == {1}
    assert {r["predicted"] for r in quality_rules.scored(docs, labels([(1, 0), (1, None)])).collect()} == {0}
    assert quality_rules.scored(docs.limit(0), labels([])).count() == 0


def test_tree_paths():
    text = "Tree\n  If (feature 0 <= 0.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 0.5)\n   Predict: 1.0\n"
    low, high = (quality_rules.Bound("a", above, 0.5) for above in (False, True))
    inner = [quality_rules.Bound("b", above, 2.0) for above in (False, True)]
    assert quality_rules.tree_paths(text, ["a", "b"]) == {(low,), (low, inner[0]), (low, inner[1]), (high,)}


def test_pipeline_stages_keep_the_documents_columns(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage-test")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
