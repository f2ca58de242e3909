"""Jobs of ``(spark, folder)`` over the corpus tables of a table folder, one per operator.

Each job runs its operator over the whole table and returns one row per document,
page, conversation or neighbour.  Where an operator's result is long text, the job
returns its digest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact, language, lines, mixing, neighbours, pieces, quality, repair, simhash, urls, warc, whitening
from marketlens.session import work_folder

#: Mean weights 3, 1 and 2 over three phases: early, steady and late sources.
CURRICULUM = [[4.0, 3.0, 2.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0]]
#: Addresses that are judged by rule.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: Score from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encoding_digests(pieces.encode_decode(docs, piece_model()).drop("text"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes, in training order."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cycled_schedule(docs.select("source").distinct(), CURRICULUM))
    first = F.get("positions", F.lit(0))
    return (mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "source", first.alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page."""
    languages, frequencies = language.learn_trigrams(table(spark, folder, "documents"))
    return language.identify(table(spark, folder, "pages"), languages, frequencies)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then read the archives back."""
    path = f"{work_folder(spark, 'archives')}/pages"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.archived_pages(spark, path)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; labels of held-out ones are never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.add_scores(docs, quality.fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def cut_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of every document; one half of the table, by hash, is the snapshot that the other half meets."""
    return exact.deduplicate(table(spark, folder, "documents"), F.xxhash64("doc_id") % 2 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the eight strongest components of all vectors, with unit variance.

    ``deviation`` is null where it doesn't fit into a long.
    """
    white = whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def judge_pages(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Whether to allow or block every page's address, by rule or as learned from the labelled addresses."""
    judged = urls.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES, *urls.train(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_score")


def repair_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, its cheapest repair and a digest of the repaired text.

    ``conversations`` lists every ``conv_id`` to report on, also those without messages.
    """
    report, repaired = repair.repair(messages)
    line = F.struct("line", F.concat("role", F.lit(":"), "text").alias("text"))
    texts = repaired.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(line))["text"], "\n").alias("_text"))
    number = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    named = [number("gaps", "gaps"), number("blank", "blank"), number("duplicate", "duplicate"), number("unfinished", "truncated"),
             number("illegal", "illegal"), number("cost", "cost"), F.coalesce("audit", F.lit("")).alias("audit")]
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(texts, "conv_id", "left")
            .select("conv_id", *named, F.sha2(F.coalesce("_text", F.lit("")).cast("binary"), 256).alias("repaired_sha256")))
