"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight per training phase.  Its weights, integrated over the
phases, set its share of the words to take; no source gives more than
``max_repeats`` times its own words, and what it can't give goes to the others
by weight.  Within a source, documents stand in hashed order and take the source
round by round until its target is met.  Integrating the weights up to a time
gives the part of the source's words that are due by then; inverting this turns
a document's place in its source into its time in training.

Running totals over a source with a third of all rows don't meet in one task: a
source's documents are dealt into slices by hash, totals per slice are summed
first, and only the totals within a slice need its rows in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Slices per source.
SLICES = 1024
_SOURCE, _SLICE, _ORDER, _BEFORE, _WEIGHTS = "_source", "_slice", "_order", "_before", "_weights"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``(…, source_size, weight)``: words to take from each source.

    ``total`` is a multiple of all words.  Sources are sorted by the level, in words
    per weight, at which they run out.  With the first ones capped, the others
    share what is left at a level that rises until all that must be capped are,
    and falls again beyond; so the highest is the right one.  There is one row
    per source, so one task holds them all.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy("_level", _SOURCE)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * F.lit(float(total)) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    shared = left / F.sum("weight").over(later)
    return (sources.withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col("weight"))
            .withColumn("_shared", shared)
            .withColumn("target", F.least("_cap", F.max("_shared").over(everywhere) * F.col("weight")))
            .drop("_cap", "_level", "_shared"))


def cycled_schedule(sources: DataFrame, phases: list[list[float]]) -> DataFrame:
    """Give sources, in code point order and null last, the weights in ``phases`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.lit([[float(w) for w in p] for p in phases]).cast("array<array<double>>")
    return sources.select("source", F.element_at(choices, (rank % len(phases) + 1).cast("int")).alias("weights"))


def mix_sources(docs: DataFrame, schedule: DataFrame, total: float = 1.5, max_repeats: float = 2.0,
                size: Column | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``positions`` to every document.

    ``schedule`` has one row per source: ``source`` and ``weights``, one positive
    mean weight for each of the equally long phases.  ``total`` times all words
    are taken.  ``copies`` says how often the mix takes the document, and
    ``positions`` when, between 0 and 1.  A null source is a source; a source
    that the schedule lacks gives nothing.  Documents without words take a place
    but add no words.  Repeated rows count as documents of their own.  Columns
    of these names in ``docs`` are replaced.
    """
    plain = docs.drop("size", "source_size", "target", "copies", "positions")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    order = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    sized = (plain.withColumn("size", word_count(F.col("text")) if size is None else size)
             .withColumn(_SOURCE, name).withColumn(_ORDER, order)
             .withColumn(_SLICE, F.pmod(F.shiftright(_ORDER, 20), F.lit(SLICES)).cast("int")))
    slices = sized.groupBy(_SOURCE, _SLICE).agg(F.sum("size").alias("_slice_size"))
    whole = slices.groupBy(_SOURCE).agg(F.sum("_slice_size").alias("source_size"))
    weights = schedule.select(name.alias(_SOURCE), "weights",
                              F.aggregate("weights", F.lit(0.0), lambda a, w: a + w).alias("weight"))
    chosen = targets(whole.join(weights, _SOURCE), total, max_repeats)
    earlier = Window.partitionBy(_SOURCE).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn(_BEFORE, F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)))
              .drop("_slice_size").join(chosen.drop("weight").withColumnRenamed("weights", _WEIGHTS), _SOURCE, "left")
              .withColumn("source_size", F.coalesce("source_size", F.lit(0)))
              .withColumn("target", F.coalesce("target", F.lit(0.0))))
    in_slice = (Window.partitionBy(_SOURCE, _SLICE).orderBy(_ORDER, "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col(_BEFORE) + F.sum("size").over(in_slice) - F.col("size") / 2
    rounds = (F.col("target") - F.col("_middle")) / F.greatest("source_size", F.lit(1))
    copies = F.when(rounds > 0, F.ceil(rounds)).otherwise(0).cast("int")
    demand = F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                         lambda k: (F.col("_middle") + k * F.col("source_size")) / F.col("target"))
    positions = F.when(F.col("copies") > 0, F.transform(demand, lambda d: time_of(d, F.col(_WEIGHTS))))
    return (sized.join(starts, [_SOURCE, _SLICE]).withColumn("_middle", middle)
            .withColumn("copies", copies).withColumn("positions", F.coalesce(positions, F.array().cast("array<double>")))
            .drop(_SOURCE, _SLICE, _ORDER, _BEFORE, "_middle", _WEIGHTS))


def time_of(demand: Column, weights: Column) -> Column:
    """The time by which the part ``demand`` of a source's words is due: its integrated weights, inverted."""
    due = demand * F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    empty = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("time"))
    step = lambda a, w: F.struct(
        (a["sum"] + w).alias("sum"),
        (a["time"] + F.greatest(F.lit(0.0), F.least(F.lit(1.0), (due - a["sum"]) / w))).alias("time"))
    return F.aggregate(weights, empty, step, lambda a: a["time"] / F.size(weights))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by its position in training, without the columns that mixing added."""
    return (mixed.withColumn("_position", F.explode("positions")).orderBy("_position", "doc_id")
            .drop("size", "source_size", "target", "copies", "positions", "_position"))
