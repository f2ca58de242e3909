"""Quality scores from supervised subword embeddings.

Words and character n-grams are hashed to vectors.  A document is the average of
its features' vectors, and a softmax over a linear layer gives the chance that a
reviewer would call it good.  Vectors and layer are learned together by
stochastic gradient descent on labelled documents, in numpy, in one task.

Averaging and the linear layer commute, so for scoring each vector is reduced to
the number by which its feature moves the decision.  That table is small and
fixed in size; it goes to every task, and whole texts are scored from their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import subwords

#: Labelled documents that training uses at most, on average; they are chosen by hash.
TRAINING_DOCUMENTS = 3000
BITS = 16
DIMENSIONS = 8
#: Sizes of the character n-grams, in bytes.
NGRAMS = (3,)


def _features(data: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of n-grams by byte, and of words, with where the words start."""
    grams = [subwords.ngrams(data, BITS, n).astype(np.int64) + (i << BITS) for i, n in enumerate(NGRAMS)]
    words, starts = subwords.words(data, BITS)
    return grams, words.astype(np.int64) + (len(NGRAMS) << BITS), starts


@dataclass
class Model:
    """What each feature adds to the decision, for n-grams and words, and the decision without any."""

    table: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for start, end, data, offsets in subwords.portions(texts):
            grams, words, starts = _features(data)
            total = np.add.reduceat(sum(self.table[g] for g in grams), offsets[:-1], dtype=float) / np.diff(offsets) / len(NGRAMS)
            before = np.searchsorted(starts, offsets)
            sums = np.concatenate([[0.0], np.cumsum(self.table[words], dtype=float)])[before]
            total += np.diff(sums) / np.maximum(np.diff(before), 1)
            out[start:end] = 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))
        return out


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 8, rate: float = 0.5, batch: int = 32, seed: int = 7) -> Model:
    """Learn embeddings and softmax layer together; every document weighs the same."""
    rng = np.random.default_rng(seed)
    size = (len(NGRAMS) + 1) << BITS
    rows = []
    for _, _, data, offsets in subwords.portions(texts):
        grams, words, starts = _features(data)
        before = np.searchsorted(starts, offsets)
        for i in range(len(offsets) - 1):
            part = [np.unique(g[offsets[i]:offsets[i + 1]], return_counts=True) for g in grams]
            n = offsets[i + 1] - offsets[i]
            found = [(f, c / n / len(NGRAMS)) for f, c in part]
            own = words[before[i]:before[i + 1]]
            if len(own):
                f, c = np.unique(own, return_counts=True)
                found.append((f, c / len(own)))
            rows.append((np.concatenate([f for f, _ in found]), np.concatenate([c for _, c in found]).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    offset, seen = np.zeros(2, np.float32), np.full(size, 1e-6, np.float32)
    hot = np.eye(2, dtype=np.float32)[labels.astype(int)]
    for epoch in range(epochs):
        for chosen in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            if not len(chosen):
                continue
            lengths = [len(rows[i][0]) for i in chosen]
            features = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])[:, None]
            first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            mean = np.add.reduceat(vectors[features] * shares, first)
            logits = mean @ layer + offset
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - hot[chosen]
            step = np.repeat(error @ layer.T, lengths, axis=0) * shares
            # Rare features keep a larger step: each is scaled by the gradients it has seen.
            seen += np.bincount(features, (step ** 2).mean(axis=1), size).astype(np.float32)
            step *= rate / np.sqrt(seen[features])[:, None]
            order = np.argsort(features, kind="stable")
            ordered = features[order]
            at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            vectors[ordered[at]] -= np.add.reduceat(step[order], at) / np.sqrt(len(chosen))
            layer -= 0.1 * mean.T @ error / len(chosen)
            offset -= 0.1 * error.mean(axis=0)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(offset[1] - offset[0]))


def held_out(id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_by_hash(rows: DataFrame, id: str, most: int, salt: str = "sample") -> DataFrame:
    """About ``most`` rows chosen by the hash of ``id``, or all if there are fewer; the same ones each time.

    Samples with different salts are independent of each other.
    """
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(salt), id), F.lit(1 << 30)) < int(most / n * (1 << 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on about ``most`` labelled documents that are not held out.

    Labels are 0 or 1 in ``quality``; rows without a label are skipped.  Without
    any usable row every document scores one half.
    """
    usable = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", F.col("quality").alias("_label"))
    chosen = sample_by_hash(usable, "doc_id", most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_label", F.xxhash64("doc_id").alias("_order"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found).sort_by("_order")
        model = train(table["text"].to_pylist(), table["_label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.table.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    rows = rows.withColumn("_label", F.col("_label").cast("int"))
    learned = rows.repartition(1).mapInArrow(run, "weights binary, bias double").first()
    if learned is None:
        return Model(np.zeros((len(NGRAMS) + 1) << BITS, np.float32), 0.0)
    return Model(np.frombuffer(bytes(learned.weights), np.float32), learned.bias)


def add_scores(docs: DataFrame, model: Model, score: str = "score") -> DataFrame:
    """Add ``score``, the chance (0 to 1) that the whole ``text`` is good; null counts as empty.

    A column already named ``score`` is replaced.
    """
    kept = docs.drop(score)
    schema = kept.withColumn(score, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return kept.mapInArrow(run, schema)
