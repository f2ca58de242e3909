"""Page languages against a plain version of the same evidence; all pages are made up."""

from __future__ import annotations

import math
import time
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import language, subwords

WORDS = {"de": "der die und nicht ist", "en": "the and of is not", "fr": "le les et est pas"}


def test_endless_marks_are_read_in_one_go():
    start = time.perf_counter()
    for odd in ("<" * 5_000_000, "<!--" * 1_200_000, "<script>" * 600_000, "</script " * 600_000, "<a" * 2_500_000):
        language.visible_text(odd)
    assert time.perf_counter() - start < 20
    assert language.visible_text("a<b>c</b> 1 < 2 &amp; <!-- x --> d<script>e</script>f <!-- rest").split() == "a c 1 < 2 & d f".split()


@pytest.fixture(scope="module")
def learned(spark):
    docs = spark.createDataFrame([(i, lang, words * 20) for i, (lang, words) in enumerate(WORDS.items())], "doc_id long, lang string, text string")
    return language.learn_trigrams(docs)


def plainly(pages, languages, tables):
    """The posterior of every page, from loops over all pages."""
    weight, rows = language.PRIOR_PAGES, []
    for _, host, declared, text in pages:
        logs = np.zeros(len(languages))
        if text:
            grams = subwords.ngrams(np.frombuffer(text.encode() + b"\0\0", np.uint8), language.BITS)
            logs = np.array([t[grams].sum(dtype=float) for t in tables]) * min(len(grams) - 1, language.EVIDENCE_TRIGRAMS) / len(grams)
        rows.append((host, declared, logs, languages[int(logs.argmax())] if text else None))
    counts = lambda chosen: np.array([sum(r[3] == lang for r in chosen) for lang in languages], float)
    overall = (counts(rows) + 1) / (counts(rows).sum() + len(languages))
    claims, answers = Counter((r[1], r[3]) for r in rows if r[1] and r[3]), []
    for host, declared, logs, text_lang in rows:
        suffix = counts([r for r in rows if r[0].split(".")[-1] == host.split(".")[-1]])
        wider = (suffix + weight * overall) / (suffix.sum() + weight)
        own = counts([r for r in rows if r[0] == host])
        found = logs + np.log((own + weight * (wider if suffix.any() else overall)) / (own.sum() + weight))
        if declared:
            found = found + [math.log((claims[declared, true] + 1) / (sum(claims[said, true] for said in languages) + len(languages))) for true in languages]
        answers.append((languages[int(found.argmax())], 1 / np.exp(found - found.max()).sum(), text_lang))
    return answers


def test_evidence_is_weighed_like_by_hand(spark, learned):
    pages = [(i, f"{'ab'[i % 2]}.{'com' if i % 3 else 'net'}", [None, "de", "en"][i % 3], [WORDS["de"], WORDS["en"], WORDS["fr"], "", "est"][i % 5]) for i in range(40)]
    pages += [(40, "lone.xyz", None, ""), (41, "lone.xyz", "fr", ""), (0, "a.net", None, WORDS["de"])]
    rows = [(i, f"http://{host.upper()}/x", f"<html{f' lang={d}' if d else ''}><p>{text}</p></html>", "mine") for i, host, d, text in pages]
    found = language.identify(spark.createDataFrame(rows, "page_id long, url string, html string, lang string"), *learned).collect()
    expected = plainly(pages, *learned)
    assert len(found) == len(pages)
    by_id = {page[0]: answer for page, answer in zip(pages, expected)}
    for r in found:
        lang, confidence, text_lang = by_id[r.page_id]
        assert (r.lang, r.text_lang) == (lang, text_lang) and r.confidence == pytest.approx(confidence, rel=1e-6)


def test_pages_without_evidence_and_no_pages(spark, learned):
    schema = "page_id long, url string, html string"
    pages = [(i, "http://x.com/", f"<p>{WORDS['fr']}</p>") for i in range(30)] + [(98, "http://x.com/1", None), (99, None, "<p> </p>")]
    found = {r.page_id: r for r in language.identify(spark.createDataFrame(pages, schema), *learned).collect()}
    assert (found[98].text_lang, found[98].lang, found[99].text_lang, found[99].host) == (None, "fr", None, "")
    assert language.identify(spark.createDataFrame([], schema), *learned).collect() == []
