"""SentencePiece encoding and decoding of whole texts for merge-type (BPE) vocabularies.

A text becomes one string in which every space is the mark U+2581, with one
mark in front.  No piece has a mark after another character, so the string
splits before each run of marks into chunks that merge independently.  In each
chunk an agenda of adjacent symbol pairs, best score first and then leftmost,
says which pair merges next; a symbol outside the vocabulary falls back to its
UTF-8 bytes.  Thousands of short chunks merge side by side: their agendas are the
rows of one array, and each step takes the best pair of every row.  Long chunks
and those with symbols outside the vocabulary have a heap of their own.

Chunks repeat a lot, so a task keeps the ids of those it has met, up to a bound,
and compares every new one with the sentencepiece library's answer, an Arrow
batch at a time.

The model file is small and fixed; its bytes travel with the task, so executors
need no local copy.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
#: New chunks after which a task forgets those that it hasn't met since the last time it forgot.
REMEMBERED_CHUNKS = 200_000
#: Characters of text that are encoded at once.
BATCH_CHARS = 1_000_000
#: Symbols of the longest chunks that merge side by side, and the number of such chunks.
SHORT_CHUNK, SIDE_BY_SIDE = 32, 8192
_NEVER = np.iinfo(np.int32).max

_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
_codecs: dict[int, Codec] = {}


class Codec:
    """Encodes and decodes with the merge-type model whose serialized form is ``model``."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        self.ids, self.surfaces, self.bytes = {}, [], {}
        for i in range(size):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.surfaces.append(bytes([value]))
            elif lib.is_control(i) or lib.is_unknown(i):
                self.surfaces.append(b"" if lib.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.surfaces.append(piece.replace(MARK, " ").encode())
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids) or len(self.bytes) != 256:
            raise ValueError("needs a vocabulary whose pieces mark only word starts, with all byte pieces")
        self.scores = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self._tabulate_pairs(size)
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _tabulate_pairs(self, size: int) -> None:
        """Sorted keys of all pairs of pieces that merge, with the rank of the merged piece's score and its id."""
        ids, ranks = self.ids, {score: i for i, score in enumerate(sorted(set(self.scores.values())))}
        pairs = sorted((ids[piece[:i]] * size + ids[piece[i:]], ranks[self.scores[piece]], merged) for piece, merged in ids.items()
                       for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids)
        self.size, (self.pairs, self.ranks, self.merged) = size, np.array(pairs or [(-1, _NEVER, -1)], np.int64).T.copy()
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of what each pair merges to; a pair that doesn't merge is ranked last."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NEVER), self.merged[at]

    def merge_all(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of each chunk."""
        packed: list[bytes | None] = [None] * len(chunks)
        short = sorted((i for i, c in enumerate(chunks) if len(c) <= SHORT_CHUNK), key=lambda i: len(chunks[i]))
        for start in range(0, len(short), SIDE_BY_SIDE):
            some = short[start:start + SIDE_BY_SIDE]
            for i, ids in zip(some, self._merge_side_by_side([chunks[i] for i in some])):
                packed[i] = ids
        return [array("i", self.merge(c)).tobytes() if ids is None else ids for c, ids in zip(chunks, packed)]

    def _merge_side_by_side(self, chunks: list[str]) -> list[bytes | None]:
        """Packed ids of short chunks; None for those with symbols outside the vocabulary."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        rows, width = len(chunks), int(lengths.max()) + 1
        inside = np.arange(width) < lengths[:, None]
        # The last column stands for what lies beyond either end of a chunk.
        symbols = np.full((rows, width), -1, np.int64)
        symbols[inside] = self.characters[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)]
        foreign = (inside & (symbols < 0)).any(axis=1)
        after = np.broadcast_to(np.minimum(np.arange(1, width + 1), width - 1), (rows, width)).copy()
        before = np.broadcast_to(np.arange(-1, width - 1), (rows, width)).copy()
        agenda, merged = np.full((rows, width), _NEVER, np.int64), np.zeros((rows, width), np.int64)
        agenda[:, :-1], merged[:, :-1] = self._look_up(symbols[:, :-1], symbols[:, 1:])
        row = np.flatnonzero(~foreign)
        while len(row):
            left = agenda[row].argmin(axis=1)
            found = agenda[row, left] != _NEVER
            row, left = row[found], left[found]
            right = after[row, left]
            following, previous = after[row, right], before[row, left]
            symbols[row, left], symbols[row, right] = merged[row, left], -1
            agenda[row, right], after[row, left], before[row, following] = _NEVER, following, left
            agenda[row, left], merged[row, left] = self._look_up(symbols[row, left], symbols[row, following])
            agenda[row, previous], merged[row, previous] = self._look_up(symbols[row, previous], symbols[row, left])
        left_over = symbols >= 0
        ids = symbols[left_over].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(left_over.sum(axis=1))).tolist()
        return [None if f else ids[a:b] for f, a, b in zip(foreign.tolist(), [0, *ends], ends)]

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk, by merging the best pair on the agenda until none is left."""
        scores, symbols, n = self.scores, list(chunk), len(chunk)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in scores:
                agenda.append((scores[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= n or symbols[left] + symbols[right] != pair or not symbols[left] or not symbols[right]:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                longer = pair + symbols[following]
                if longer in scores:
                    heapq.heappush(agenda, (scores[longer], left, longer))
            previous = before[left]
            if previous >= 0:
                longer = symbols[previous] + pair
                if longer in scores:
                    heapq.heappush(agenda, (scores[longer], previous, longer))
        ids = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids.extend([known] if known is not None else [self.bytes[b] for b in symbol.encode()])
        return ids

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks not met before and check them against the library."""
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.older, self.chunks = self.chunks, {}
        chunks = chunks - self.chunks.keys()
        again = chunks & self.older.keys()
        self.chunks.update(zip(again, map(self.older.__getitem__, again)))
        new = list(chunks - again)
        merged = self.merge_all(new)
        # The library puts the first mark in front itself, except before an empty text.
        expected = self.library.encode([c[1:] for c in new], num_threads=1)
        for chunk, ours, theirs in zip(new, merged, expected):
            if ours != array("i", theirs).tobytes() and chunk != MARK:
                raise ValueError(f"chunk {chunk!r} encodes to {list(array('i', ours))}, the sentencepiece library has {theirs}")
            self.chunks[chunk] = ours

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif "  " in text or text[-1] == " " or text[0] == " " or MARK in text:
                split.append(_CHUNK.findall(MARK + text.replace(" ", MARK)))
            else:
                split.append((MARK + text.replace(" ", " " + MARK)).split(" "))
        self.learn(set().union(*split))
        get = self.chunks.__getitem__
        return [b"".join(map(get, chunks)) for chunks in split]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the space that encoding put in front."""
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def _codec(model: bytes) -> Codec:
    """One codec per worker process and model, kept for later tasks."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(model)
    return _codecs[key]


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about BATCH_CHARS characters, or one longer text."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > BATCH_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def encode_decode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                  decoded: str = "decoded_text") -> DataFrame:
    """Add the ids of ``text`` (array of int) and the text decoded from those ids.

    A null or empty text has no ids and decodes to the empty text.  Texts keep
    their whole length.  Columns already named ``ids`` or ``decoded`` are
    replaced; all others stay as they are.
    """
    kept = docs.drop(ids, decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for start, end in _portions(texts):
                packed = codec.encode([t or "" for t in texts[start:end]])
                offsets, total = [0], 0
                for p in packed:
                    total += len(p) // 4
                    offsets.append(total)
                values = pa.Array.from_buffers(pa.int32(), total, [None, pa.py_buffer(b"".join(packed))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                back = pa.array([codec.decode(array("i", p)) for p in packed], pa.string())
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, back], names=schema.names)

    return kept.mapInArrow(run, schema)


def encoding_digests(encoded: DataFrame, ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded).cast("binary"), 256).alias("decoded_sha256"))
