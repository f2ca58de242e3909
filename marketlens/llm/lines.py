"""Removing lines that repeat, exactly or nearly, across the documents of a corpus.

Lines are near copies if at most ``max_edits`` insertions, deletions or
replacements of characters part them, or a few of whole words.  How many words
depends on the shorter line: one from FIRST_WORDS words on, and one more each time
their number doubles.  If a line is cut into one segment more than it may have
edits, one of them must occur unchanged in every near copy, close to where it
stands.  This holds for segments of characters and of words.  So each line is listed under its segments, and each line looks up the
substrings of its own that could be such a segment, for every length that a near
copy can have.  Lines that meet under a key are verified with the edit distance,
kept in one machine word per error count because only a band around the diagonal
matters.

Of each group of linked lines the first occurrence stays, by document id and
place.  Blank lines always stay.  Lines shorter than ``near_chars`` characters
only match exact copies, because a few edits make them another line.

Looking up every substring would move far more keys than lines.  So a first pass
collects the keys that lines are listed under in a bitmap.  A second pass looks up each line's
keys there, and only those that are found meet the lists.  In the end the texts of
lines that share a key travel, and no others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buckets import part_pairs
from marketlens.operators.components import connected_components
from marketlens.session import checkpoint_root

#: Words of the shortest lines that are near copies if one word differs.
FIRST_WORDS = 6
#: Bits of the map of keys (16 MB).  When some hundred million lines fill it, more keys pass, and none is lost.
MAP_BITS = 1 << 27
#: Bits of the part of the map that one row holds.
BLOCK_BITS = 1 << 15
KEY_BITS = 44
#: Characters of lines that are hashed, or sent on, at once.
CHARS_AT_ONCE = 500_000
#: An odd factor of the polynomial hash, its inverse modulo 2**64, and a factor for seeds.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_SEED_FACTOR = np.uint64(0xFF51AFD7ED558CCD)


def word_edits(words: int) -> int:
    """How many edits of words may part a line of so many words from a longer near copy."""
    return (words // FIRST_WORDS).bit_length()


@lru_cache(maxsize=1 << 14)
def key_places(size: int, max_edits: int | None) -> np.ndarray:
    """Keys of a line of ``size`` characters, one row each: start, end, seed, and whether it is listed under the key.

    A line only looks up the others.  Without ``max_edits``, ``size`` counts
    words, and :func:`word_edits` says how many may differ.
    """
    places, most = [], word_edits(size) if max_edits is None else max_edits
    for length in range(size, size - most - 1, -1):
        edits = word_edits(length) if max_edits is None else max_edits
        shift, start, parts = size - length, 0, edits + 1
        if length < parts or shift > edits or not edits and max_edits is None:
            break
        for i in range(parts):
            width = length // parts + (i >= parts - length % parts)
            # A segment moves by no more than the edits before it, nor than those after it allow.
            first = max(0, start - i, start + shift - (edits - i))
            last = min(size - width, start + i, start + shift + edits - i)
            places.extend((at, at + width, length * parts + i, not shift and at == start) for at in range(first, last + 1))
            start += width
    return np.array(places, np.int64).reshape(-1, 4)


def _word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each line, and a hash of every word, from running sums over all bytes."""
    data = np.frombuffer("".join(f"{line} " for line in lines).encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.fromiter((line.count(" ") + 1 for line in lines), np.int64, len(lines))
    ends = np.flatnonzero(data == 32)
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + _FACTOR) * powers[:-1], out=sums[1:])
    starts = np.concatenate([[0], ends + 1])[:-1]
    return counts, _mixed((sums[ends] - sums[starts]) * inverse[starts]) >> np.uint64(32)


def line_keys(lines: list[str], max_edits: int, only_listed: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(line's place in lines, key, listed)`` of every key of every line, by characters and by words.

    An edited character changes two words at most, when a space comes or goes.  So
    lines that may differ in twice ``max_edits`` words need no keys by characters.
    """
    counts, words = _word_hashes(lines)
    # Word counts of near copies by characters differ by max_edits at most.
    few = np.flatnonzero(counts < (FIRST_WORDS << max(0, 2 * max_edits - 1)) + max_edits)
    short = [lines[i] for i in few]
    characters = np.frombuffer("".join(short).encode("utf-32-le", "surrogatepass"), np.uint32)
    row, key, listed = _keys(np.fromiter(map(len, short), np.int64, len(short)), characters, max_edits, only_listed)
    by_characters = few[row], key, listed
    by_words = _keys(counts, words, None, only_listed)
    return tuple(np.concatenate(both) for both in zip(by_characters, by_words))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's factor and of its inverse, modulo 2**64."""
    both = []
    for factor in (_FACTOR, _INVERSE):
        powers = np.full(n + 1, factor)
        powers[0] = 1
        both.append(np.cumprod(powers, out=powers))
    return both[0], both[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * _FACTOR
    return h ^ h >> np.uint64(29)


def _keys(sizes: np.ndarray, units: np.ndarray, max_edits: int | None, only_listed: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of lines that have ``sizes`` units each, characters or words; ``units`` has those of all lines.

    A key is a hash of a run of units and its seed.  Runs are hashed as
    polynomials, from running sums over all units, so each costs the same
    whatever its length.  Keys have KEY_BITS bits, as most are only counted; runs
    that share one by chance are told apart when their lines are verified.
    """
    distinct, own = np.unique(sizes, return_inverse=True)
    tables = [key_places(int(size), max_edits) for size in distinct]
    if only_listed:
        tables = [t[t[:, 3] == 1] for t in tables]
    counts = np.array([len(t) for t in tables], np.int64)
    per_line = counts[own]
    row = np.repeat(np.arange(len(sizes)), per_line)
    skipped = (np.cumsum(counts) - counts)[own] - (np.cumsum(per_line) - per_line)
    start, end, seed, listed = np.concatenate([np.empty((0, 4), np.int64), *tables])[np.arange(len(row)) + skipped[row]].T
    begin = (np.cumsum(sizes) - sizes)[row]

    powers, inverse = _powers(len(units))
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum((units + _FACTOR) * powers[:-1], out=sums[1:])
    key = (sums[begin + end] - sums[begin + start]) * inverse[begin + start] + seed.astype(np.uint64) * _SEED_FACTOR
    return row, (_mixed(key) >> np.uint64(64 - KEY_BITS)).astype(np.int64), listed.astype(bool)


def _shared_start(a: str | list[str], b: str | list[str]) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def near_copies(a: str, b: str, max_edits: int, words: tuple[list[str], list[str]] | None = None) -> bool:
    """Whether at most ``max_edits`` characters, or as many words as :func:`word_edits` allows, part two lines."""
    if within_edits(a, b, max_edits):
        return True
    x, y = words or (a.split(" "), b.split(" "))
    most = word_edits(min(len(x), len(y)))
    return most > 0 and within_edits(x, y, most)


def within_edits(a: str | list[str], b: str | list[str], max_edits: int) -> bool:
    """Whether the edit distance of ``a`` and ``b``, texts or lists of words, is at most ``max_edits``.

    Bit ``e`` of ``states[d]`` says that, after some characters of ``b``, the
    prefix of ``a`` that is ``e - max_edits`` longer is within ``d`` edits.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    band = (1 << (2 * max_edits + 1)) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(a[:max_edits + 1]):
        masks[c] = masks.get(c, 0) | 1 << (i + max_edits)
    entered = max_edits + 1
    states = [((2 << d) - 1) << max_edits & band for d in range(max_edits + 1)]
    for j, c in enumerate(b):
        match = masks.get(c, 0) >> j & band
        previous, states = states, [states[0] & match]
        for d in range(1, max_edits + 1):
            less = previous[d - 1]
            states.append((previous[d] & match | less | less >> 1 | states[d - 1] << 1) & band)
        if not states[-1]:
            return False
        if entered < len(a):
            masks[a[entered]] = masks.get(a[entered], 0) | 1 << (entered + max_edits)
            entered += 1
    return bool(states[-1] >> (len(a) - len(b) + max_edits) & 1)


def _portions(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to at most ``most``, or of one larger row."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield start, end
        start = end


def _near_lines(batches: Iterator[pa.RecordBatch], near_chars: int) -> Iterator[pa.RecordBatch]:
    """Lines of ``near_chars`` characters or more, without repeats in a batch, in portions of bounded length."""
    for batch in batches:
        first = np.sort(np.unique(batch.column(0).to_numpy(), return_index=True)[1])
        once = batch.take(pa.array(first))
        long = once.filter(pc.greater_equal(pc.utf8_length(once.column(1)), near_chars))
        for first, last in _portions(pc.utf8_length(long.column(1)).to_numpy(), CHARS_AT_ONCE):
            yield long.slice(first, last - first)


def _listed_map(near_chars: int, max_edits: int):
    """A function on Arrow batches of lines: the map of the keys that a task's lines are listed under, by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MAP_BITS // 8, np.uint8)
        for part in _near_lines(batches, near_chars):
            key = np.unique(line_keys(part.column(1).to_pylist(), max_edits, only_listed=True)[1] % MAP_BITS)
            np.bitwise_or.at(bits, key >> 3, (1 << (key & 7)).astype(np.uint8))
        blocks = bits.reshape(-1, BLOCK_BITS // 8)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, len(used) // 256 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([blocks[i].tobytes() for i in some], pa.binary())], names=["block", "bits"])

    return run


def _found_keys(near_chars: int, max_edits: int, packed: bytes, texts: bool):
    """A function on Arrow batches of lines: their keys that are in the map ``packed``, if asked for with the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(zlib.decompress(packed), np.uint8)
        for part in _near_lines(batches, near_chars):
            ids, lines = part.columns
            row, key, listed = line_keys(lines.to_pylist(), max_edits)
            found = np.flatnonzero(wanted[key % MAP_BITS >> 3] >> (key & 7) & 1)
            row, key, listed = row[found], key[found], listed[found]
            if not texts:
                yield pa.RecordBatch.from_arrays([pa.array(key), ids.take(pa.array(row)), pa.array(listed)], names=["bucket", "short_id", "listed"])
                continue
            for a, b in _portions(pc.utf8_length(lines).to_numpy()[row], CHARS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(key[a:b]), pa.array(listed[a:b]), lines.take(pa.array(row[a:b]))], names=["bucket", "listed", "line"])

    return run


def key_map(blocks: DataFrame) -> bytes:
    """The map whose ``(block, bits)`` may lie in several rows, compressed, as most of it is empty."""
    bitmap = np.zeros(MAP_BITS // 8, np.uint8)
    for block, bits in blocks.groupBy("block").agg(F.bitmap_or_agg("bits")).collect():
        bitmap[BLOCK_BITS // 8 * block:BLOCK_BITS // 8 * (block + 1)] = np.frombuffer(bytes(bits), np.uint8)
    return zlib.compress(bitmap.tobytes(), 1)


def group_links(lines: list[str], listed: list[int], max_edits: int) -> list[tuple[int, int]]:
    """Links between places in ``lines`` that connect the near copies of ``listed`` ones.

    Lines may share a passage and little else.  So words are counted in 64 bins
    first: a word's edit moves two counts at most, and a character's three, so lines whose counts are
    farther apart are no near copies.
    """
    words = [line.split(" ") for line in lines]
    bins = np.array([np.bincount([hash(w) & 63 for w in some], minlength=64) for some in words], np.int32)
    root, links = list(range(len(lines))), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a in listed:
        most = max(2 * word_edits(len(words[a])), 3 * max_edits)
        for b in np.flatnonzero(np.abs(bins - bins[a]).sum(axis=1) <= most).tolist():
            ra, rb = find(a), find(b)
            if ra != rb and near_copies(lines[a], lines[b], max_edits, (words[a], words[b])):
                root[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
    return links


def _linked(max_edits: int):
    """A function on Arrow batches of groups: links that connect each group's near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for members in batch.column(0):
                rows = list({m["line_id"]: m for m in sorted(members.as_py(), key=lambda m: m["listed"])}.values())
                for a, b in group_links([m["line"] for m in rows], [i for i, m in enumerate(rows) if m["listed"]], max_edits):
                    src.append(rows[a]["line_id"])
                    dst.append(rows[b]["line_id"])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.binary()), pa.array(dst, pa.binary())], names=["src", "dst"])

    return run


def near_line_links(lines: DataFrame, max_edits: int, near_chars: int) -> DataFrame:
    """Links ``(src, dst)`` between line ids that connect near copies, from ``line`` with repeats."""
    named = lines.select(F.xxhash64("line").alias("short_id"), "line")
    listed = key_map(named.mapInArrow(_listed_map(near_chars, max_edits), "block long, bits binary"))
    keys = named.mapInArrow(_found_keys(near_chars, max_edits, listed, False), "bucket long, short_id long, listed boolean")
    shared = _telling_buckets(keys).checkpoint()
    place = F.pmod(F.col("bucket"), F.lit(MAP_BITS))
    blocks = (shared.groupBy(F.floor(place / BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.pmod(place, F.lit(BLOCK_BITS))).alias("bits")))
    texts = named.mapInArrow(_found_keys(near_chars, max_edits, key_map(blocks), True), "bucket long, listed boolean, line string")
    once = (texts.join(shared.select("bucket"), "bucket", "left_semi").groupBy("bucket", line_id().alias("line_id"))
            .agg(F.max("listed").alias("listed"), F.first("line").alias("line")))
    groups = (part_pairs(once, shared, "bucket", "line_id").groupBy("bucket", "_low", "_high")
              .agg(F.collect_list(F.struct("line_id", "listed", "line")).alias("members")).select("members"))
    return groups.mapInArrow(_linked(max_edits), "src binary, dst binary")


def _telling_buckets(keys: DataFrame) -> DataFrame:
    """``(bucket, n)`` of the buckets in which ``n`` lines, one of them listed, may be near copies.

    Near copies share most of their keys.  Of buckets with the same lines, listed
    alike, one is enough; 128 bits stand for the lines of a bucket.
    """
    once = keys.repartition("bucket").groupBy("bucket", "short_id").agg(F.max("listed").alias("listed"))
    # Two lines are compared whichever of them is listed.
    member = lambda salt: F.xxhash64(F.lit(salt), "short_id", "listed")
    found = (once.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("listed").alias("listed"), F.min("short_id").alias("low"), F.max("short_id").alias("high"),
                                        F.bit_xor(member(1)).alias("a"), F.bit_xor(member(2)).alias("b"))
             .where("n > 1 and listed"))
    pair = F.col("n") == 2
    return (found.groupBy("n", F.when(pair, F.col("low")).otherwise(F.col("a")).alias("a"), F.when(pair, F.col("high")).otherwise(F.col("b")).alias("b"))
            .agg(F.min("bucket").alias("bucket")).select("bucket", "n"))


def line_id() -> Column:
    """128 bits that stand for a line."""
    return F.unhex(F.md5(F.col("line").cast("binary")))


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, near_chars: int = 40) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``lines_dropped``.

    Every row stays, with an empty text if all of its lines occur earlier.  A
    null text stays null, and rows with a null ``doc_id`` keep their texts.  Rows
    that repeat a ``doc_id`` are one document: they keep the same lines.
    Other columns stay, but for any named ``_kept``, ``_lines`` or ``_stay``.
    """
    checkpoint_root(docs.sparkSession)
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .where(F.trim("line", F.lit(" \t\r")) != ""))
    first = lines.groupBy(line_id().alias("line_id")).agg(F.min(F.struct("doc_id", "place")).alias("first"))
    links = near_line_links(lines.select("line"), max_edits, near_chars)
    roots = connected_components(links).withColumnRenamed("node", "line_id")
    cut = docs.drop("_kept", "lines_dropped").join(kept_places(first, roots), "doc_id", "left").withColumn("_lines", F.split("text", "\n"))
    blank = F.transform("_lines", lambda line, i: F.when(F.trim(line, F.lit(" \t\r")) == "", i))
    places = F.array_union(F.coalesce("_kept", F.array().cast("array<int>")), blank)
    stay = F.array_sort(F.filter(places, lambda i: i < F.size("_lines")))
    cut = cut.withColumn("_stay", F.when(F.col("doc_id").isNotNull(), stay))
    dropped = F.when(F.col("_stay").isNull(), 0).otherwise(F.size("_lines") - F.size("_stay"))
    left = F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n")
    return (cut.withColumn("lines_dropped", dropped.cast("long"))
            .withColumn("text", F.when(F.col("lines_dropped") > 0, left).otherwise(F.col("text")))
            .drop("_kept", "_lines", "_stay"))


def kept_places(first: DataFrame, roots: DataFrame) -> DataFrame:
    """``(doc_id, _kept)``: the places of the lines that come first in their class, from each distinct line's first occurrence."""
    classes = first.join(roots, "line_id", "left").groupBy(F.coalesce("root", "line_id")).agg(F.min("first").alias("first"))
    return classes.groupBy("first.doc_id").agg(F.collect_list("first.place").alias("_kept"))
