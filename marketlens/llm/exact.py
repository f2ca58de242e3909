"""Exact deduplication of an incoming batch against an immutable snapshot.

A snapshot keeps one row per distinct text: its digest, the document that stays
and the number of copies.  Because it never changes, its digests also go into
binary fuse filters (Graf and Lemire, 2022), one per shard and about nine bits a
digest.  An incoming batch is first grouped by digest, so copies inside the batch
are one row.  Its digests then pass the filters: what a filter rules out is new,
and only the rest joins the snapshot's rows.

At the end every document of a group is compared byte by byte with the one that
stays.  Copies of a very common text are dealt over many tasks for that.  Texts
that have no copy never leave the task that reads them, but for a few that a map
of the groups' digests can't tell apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.skew import join_per_key
from marketlens.llm.lines import BLOCK_BITS, MAP_BITS, key_map
from marketlens.session import checkpoint_root

#: Digests that one filter holds on average, and the least number of filters.
DIGESTS_PER_FILTER = 50_000
LEAST_SHARDS = 128
#: Copies of a text that one task compares on average.
COPIES_PER_TASK = 200
_ARITY = 3


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finalizer of MurmurHash3 over ``keys`` and ``seed``."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, in three segments that follow each other."""
    first = ((h >> np.uint64(32)) * np.uint64(segments - _ARITY + 1)) >> np.uint64(32)
    inside = [(h >> np.uint64(s)) % np.uint64(segment) for s in (0, 11, 22)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + x for i, x in enumerate(inside)]).astype(np.int64)


def _marks(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """``(seed, segment length, table)`` of a filter that accepts all of ``keys``.

    Slots that a single key uses are peeled off in rounds; filling them in the
    opposite order gives every key three slots whose marks combine to its own.
    """
    keys = np.unique(keys)
    segment = max(4, 1 << int(np.log2(max(len(keys), 1)) / 1.74 + 1.25))
    for seed in range(1, 1000):
        segments = max(_ARITY, int(np.ceil(len(keys) * (1.125 + 0.02 * seed) / segment)) + _ARITY - 1)
        h = _mixed(keys, seed)
        slots, alive, rounds = _slots(h, segment, segments), np.ones(len(keys), bool), []
        while alive.any():
            index = np.flatnonzero(alive)
            used = np.bincount(slots[:, index].ravel(), minlength=segment * segments)
            single = used[slots[:, index]] == 1
            peeled = single.any(axis=0)
            if not peeled.any():
                break
            rounds.append((index[peeled], single[:, peeled].argmax(axis=0)))
            alive[index[peeled]] = False
        if not alive.any():
            table, marks = np.zeros(segment * segments, np.uint8), _marks(h)
            for index, which in reversed(rounds):
                own = slots[which, index]
                table[own] = 0
                table[own] = marks[index] ^ np.bitwise_xor.reduce(table[slots[:, index]], axis=0)
            return seed, segment, table.tobytes()
    raise ValueError("no filter found; are the keys hashes?")


def in_filter(keys: np.ndarray, seed: int, segment: int, table: bytes) -> np.ndarray:
    """Which ``keys`` the filter accepts: all that it was built from, and about one in 256 others."""
    cells, h = np.frombuffer(table, np.uint8), _mixed(keys, seed)
    return np.bitwise_xor.reduce(cells[_slots(h, segment, len(cells) // segment)], axis=0) == _marks(h)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, null counting as empty, in lower-case hex."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def distinct_texts(digests: DataFrame) -> DataFrame:
    """``(digest, keep_id, copies)`` from ``(doc_id, digest)``; the largest id stays."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def _sharded(texts: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return texts.withColumn("key", key).withColumn("shard", F.pmod(key, F.lit(shards)).cast("int"))


def snapshot_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the snapshot's digests: ``(shard, seed, segment, cells)``."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        seed, segment, cells = build_filter(part["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "seed": seed, "segment": segment, "cells": [cells]})

    return (_sharded(snapshot, shards).select("shard", "key").groupBy("shard")
            .applyInPandas(build, "shard int, seed int, segment long, cells binary"))


def screen(batch: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Add ``maybe_known`` to distinct incoming texts: false only if the snapshot surely lacks them."""

    def check(part: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(part), bool)
        if len(own) and len(part):
            f = own.iloc[0]
            known = in_filter(part["key"].to_numpy().view(np.uint64), int(f["seed"]), int(f["segment"]), f["cells"])
        return part[["digest", "keep_id", "copies"]].assign(maybe_known=known)

    sharded = _sharded(batch, shards)
    types = dict(sharded.dtypes)
    return (sharded.groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(check, f"digest string, keep_id {types['keep_id']}, copies long, maybe_known boolean"))


def _map_place() -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(MAP_BITS))


def _perhaps_in(groups: DataFrame):
    """A column function of a digest's place in the map: false only if ``groups`` surely lacks the digest.

    The map has a fixed size.  When very many groups fill it, more texts pass.
    """
    blocks = (groups.groupBy(F.floor(_map_place() / BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.pmod(_map_place(), F.lit(BLOCK_BITS))).alias("bits")))
    packed = key_map(blocks)

    @F.pandas_udf("boolean")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bits = np.frombuffer(zlib.decompress(packed), np.uint8)
        for places in batches:
            place = places.to_numpy()
            yield pd.Series((bits[place >> 3] >> (place & 7) & 1).astype(bool))

    return found


def deduplicate(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows for which ``in_snapshot`` holds are the snapshot, all others the new
    batch.  Of equal texts the row with the largest ``doc_id`` stays, wherever it
    is.  Null texts equal empty ones.  Rows with a null ``doc_id`` never stay
    beside one that has an id.  Repeated rows count in ``group_size`` and share
    their answer.  A row whose bytes differ from those of the row that stays, in
    spite of equal digests, stays too, as a group of its own.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                          F.coalesce(in_snapshot, F.lit(False)).alias("old")).checkpoint()
    snapshot = distinct_texts(digests.where("old"))
    shards = max(LEAST_SHARDS, digests.where("old").count() // DIGESTS_PER_FILTER)
    batch = screen(distinct_texts(digests.where("not old")), snapshot_filters(snapshot, shards), shards).checkpoint()
    again = batch.where("maybe_known").select("digest", F.col("keep_id").alias("_keep"), F.col("copies").alias("_copies"))
    met = snapshot.join(again, "digest", "full_outer").select(
        "digest", F.greatest("keep_id", "_keep").alias("keep_id"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("_copies", F.lit(0))).alias("copies"))
    groups = met.unionByName(batch.where("not maybe_known").drop("maybe_known")).where("copies > 1").checkpoint()
    lone = join_per_key(digests, groups, "digest", "doc_id", "left").where("copies is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    rows = docs.select("doc_id", "text", text_digest(F.col("text")).alias("digest")).where(_perhaps_in(groups)(_map_place()))
    return lone.unionByName(_compared(join_per_key(rows, groups, "digest", "doc_id")))


def _compared(members: DataFrame) -> DataFrame:
    """Compare the bytes of each member of a group with those of the row that stays."""
    tasks = F.ceil(F.col("copies") / F.lit(COPIES_PER_TASK)).cast("int")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    keepers = (members.where(stays).groupBy("digest", "copies").agg(F.first("text").alias("_text"))
               .select("digest", "_text", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("_task")))
    dealt = members.withColumn("_task", F.pmod(F.xxhash64("doc_id"), tasks).cast("int"))
    same = F.coalesce(F.col("text"), F.lit("")) == F.coalesce(F.col("_text"), F.lit(""))
    return dealt.join(keepers, ["digest", "_task"]).select(
        "doc_id", F.when(same, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.when(same, F.col("copies")).otherwise(1).alias("group_size"), (stays | ~same).alias("kept"),
        F.col("digest").alias("text_sha256"))
