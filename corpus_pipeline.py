"""From raw documents to training data: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; `run` writes
it as Parquet and reads it again as the next stage's ``docs``.  All stages but the
last return the columns of the documents table.

    python corpus_pipeline.py <table folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jobs, lines, mixing, pieces, quality, simhash
from marketlens.session import build_session, work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, jobs.table(spark, sf_dir, "labels"))
    scored = quality.add_scores(docs, model, "_score")
    return scored.where(F.col("_score") >= jobs.GOOD).drop("_score")


def cut_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat across documents; ``n_chars`` follows the text."""
    cut = lines.drop_repeated_lines(docs).drop("lines_dropped")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights, as often as the mix needs, in training order."""
    schedule = mixing.cycled_schedule(docs.select("source").distinct(), jobs.CURRICULUM)
    # Whole rows travel as one column, so no column of theirs is taken for one that mixing adds.
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("_words"), F.struct(*docs.columns).alias("_row"))
    return mixing.training_order(mixing.mix_sources(rows, schedule, size=F.col("_words"))).select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, in the same order."""
    return pieces.encode_decode(docs, jobs.piece_model()).select("doc_id", "source", "piece_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), work_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
