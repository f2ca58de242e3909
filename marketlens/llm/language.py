"""The language of web pages, from several kinds of evidence.

Text: each language has the log frequencies of hashed byte trigrams, learned from
labelled documents.  Markup: the language that the page declares.  Address: the
language code in its path or domain.  Host: what the other pages of the host are
in.  Host frequencies are smoothed towards those of the host's suffix, and these
towards those of all pages, so a host with one page says little.

The posterior of a page is the product of its text's likelihood, its host's prior
and the chance of its declarations given each language, which the pages
themselves show.  Trigrams of running text depend on each other, so the
likelihood counts as that of EVIDENCE_TRIGRAMS of them at most.

Host and suffix frequencies are plain grouped counts, so a host with a third of
all pages is summed up before anything moves.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.skew import join_per_key
from marketlens.llm import subwords
from marketlens.session import checkpoint_root

BITS = 16
#: Labelled documents of each language that its trigram frequencies come from at most, on average; chosen by hash.
TRAINING_DOCUMENTS = 1000
EVIDENCE_TRIGRAMS = 200
#: Pages' worth of weight that the wider group has in a host's and a suffix's frequencies.
PRIOR_PAGES = 10.0

# What is never closed goes on to the end of the page, so each pattern reads a page once.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*+>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(?=[a-z/!?])[^>]*(?:>|\Z)", re.I)


def visible_text(page: str | None) -> str:
    """The text of an HTML page without markup, scripts and styles; empty for null."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page or "")))


def learn_trigrams(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang`` and, for each, the log frequency of every trigram bucket.

    Every language counts, however rare: each has a sample of its own.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    common = {lang: most / n for lang, n in sizes.items() if n > most}
    share = F.lit(1.0)
    for lang, part in common.items():
        share = F.when(F.col("lang") == lang, part).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.where(place < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                for _, _, data, _ in subwords.portions([text.as_py().lower()]):
                    own += np.bincount(subwords.ngrams(data, BITS), minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], names=["lang", "counts"])

    found = rows.repartition("lang").mapInArrow(count, "lang string, counts binary").orderBy("lang").collect()
    counts = np.array([np.frombuffer(bytes(r.counts), np.int64) for r in found]).reshape(-1, 1 << BITS) + 0.5
    return [r.lang for r in found], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_likelihoods(pages: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``(page_id, url, declared, likelihood)``: log likelihoods of each page's text, by language."""
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    rows = pages.select("page_id", "url", declared.alias("declared"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, len(frequencies)))
            for start, end, data, offsets in subwords.portions([visible_text(p.as_py()).lower().strip() for p in batch.column("html")]):
                grams, lengths = subwords.ngrams(data, BITS), np.diff(offsets)
                # Every text ends with two bytes of its own; an empty one is no evidence.
                weight = np.where(lengths > 2, np.minimum(lengths - 1, EVIDENCE_TRIGRAMS) / lengths, 0)
                for k, table in enumerate(frequencies):
                    out[start:end, k] = np.add.reduceat(table[grams], offsets[:-1], dtype=float) * weight
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(out), pa.list_(pa.float64()))],
                                             names=["page_id", "url", "declared", "likelihood"])

    return rows.mapInArrow(run, rows.drop("html").withColumn("likelihood", F.lit([0.0])).schema)


def _one_hot(lang: Column, languages: list[str]) -> list[Column]:
    return [F.when(lang == name, 1.0).otherwise(0.0) for name in languages]


def _smoothed(counts: list[str], wider: list[Column]) -> Column:
    """Frequencies from the columns ``counts``, drawn towards ``wider`` by PRIOR_PAGES pages."""
    total = sum((F.col(c) for c in counts), F.lit(PRIOR_PAGES))
    return F.array(*[(F.col(c) + PRIOR_PAGES * w) / total for c, w in zip(counts, wider)])


def identify(pages: DataFrame, languages: list[str], frequencies: np.ndarray) -> DataFrame:
    """``(page_id, lang, confidence, text_lang, declared, address_lang, host)`` for every page.

    ``text_lang`` is what the text alone says.  Pages without text go by the rest
    of the evidence; with none at all, by the frequencies of all pages.  A null or
    odd address has the host "".  Repeated rows get the same answer each.
    Without languages, ``lang`` is null.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(0.0).alias("confidence"), none.alias("text_lang"),
                            none.alias("declared"), none.alias("address_lang"), none.alias("host"))
    checkpoint_root(pages.sparkSession)
    known, n = F.lit(languages), len(languages)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    suffix = F.substring_index("host", ".", -1)
    in_path = F.regexp_extract("url", rf"://[^/?#]*/(?:[^?#]*/)?({'|'.join(map(re.escape, languages))})(?:[/?#]|$)", 1)
    best = F.array_max(F.transform("likelihood", lambda x, i: F.struct(x.alias("x"), (-i).alias("i"))))
    read = (text_likelihoods(pages, frequencies).withColumn("host", host).withColumn("suffix", suffix)
            .withColumn("address_lang", F.when(in_path != "", in_path).when(F.array_contains(known, F.col("suffix")), F.col("suffix")))
            .withColumn("declared", F.when(F.array_contains(known, F.col("declared")), F.col("declared")))
            .withColumn("text_lang", F.when(F.exists("likelihood", lambda x: x != 0), F.element_at(known, 1 - best["i"])))
            .checkpoint())
    seen = [f"_n{i}" for i in range(n)]
    hosts = (read.where("text_lang is not null").groupBy("host", "suffix")
             .agg(*[F.sum(c).alias(name) for c, name in zip(_one_hot(F.col("text_lang"), languages), seen)]))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(c).alias(c) for c in seen]).checkpoint()
    totals = suffixes.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in seen]).first()
    overall = [F.lit((t + 1.0) / (sum(totals) + n)) for t in totals]
    by_suffix = suffixes.select("suffix", _smoothed(seen, overall).alias("_wider"))
    by_host = (join_per_key(hosts, by_suffix, "suffix", "host")
               .select("host", _smoothed(seen, [F.col("_wider")[i] for i in range(n)]).alias("prior")))
    evidence = F.zip_with("likelihood", F.coalesce("prior", F.array(*overall)), lambda x, p: x + F.log(p))
    for claim in ("declared", "address_lang"):
        evidence = _add_claim(read, evidence, claim, languages)
    top = F.array_max(F.transform("evidence", lambda x, i: F.struct(x.alias("x"), (-i).alias("i"))))
    mass = F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")["x"]))
    return (join_per_key(read, by_host, "host", "page_id", "left").withColumn("evidence", evidence).withColumn("top", top)
            .select("page_id", F.element_at(known, 1 - F.col("top")["i"]).alias("lang"), (1 / mass).alias("confidence"),
                    "text_lang", "declared", "address_lang", "host"))


def _add_claim(read: DataFrame, evidence: Column, claim: str, languages: list[str]) -> Column:
    """Add the log chance of a page's claim given each language, as often as pages' texts bear it out."""
    pairs = read.where(f"text_lang is not null and {claim} is not null").groupBy(claim, "text_lang").count().collect()
    counts = {(r[0], r[1]): r[2] for r in pairs}  # at most one row per pair of languages
    chances = {}
    for said in languages:
        column = []
        for true in languages:
            total = sum(counts.get((other, true), 0) for other in languages)
            column.append(float(np.log((counts.get((said, true), 0) + 1.0) / (total + len(languages)))))
        chances[said] = column
    cases = F.lit([0.0] * len(languages))
    for said, column in chances.items():
        cases = F.when(F.col(claim) == said, F.lit(column)).otherwise(cases)
    return F.zip_with(evidence, cases, lambda x, y: x + y)
