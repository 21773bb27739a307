"""Packing tokenised documents into training sequences by minimum bin slack.

Each document becomes its token ids and one end token. Whole windows are cut off long
documents; the pieces left over wait in a pool. For every window the longest waiting
piece goes in first, then a subset-sum search over the multiset of waiting lengths finds
the pieces that fill the rest most closely: a bit set holds every reachable sum, and the
counts are read back from the sets before each step. A gap that no subset fills is closed
by cutting one more piece. What is left at the end of a task goes into sequences whose
lengths are powers of two, which need no padding.

A task packs the documents it reads, so nothing is shuffled and a lost task is simply
packed again. Memory is bounded by the pool, however many documents a task has.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.tokens import encoder
from tillroll.llm.workers import releasing

# Pieces that wait for a window; with this many lengths to choose from, nearly every
# window is filled exactly.
POOL_PIECES = 256

# Bytes of token ids in one Arrow batch of results.
BATCH_BYTES = 4 << 20

ID_BYTES = 4


def fullest_counts(available: dict[int, int], target: int) -> dict[int, int]:
    """How many pieces of each length sum to at most `target`, as close as can be."""
    reachable, steps, mask = 1, [], (1 << target + 1) - 1
    for length in sorted(available, reverse=True):
        left, take = available[length], 1
        while left > 0 and length * min(take, left) <= target and not reachable >> target & 1:
            used = min(take, left)
            steps.append((length, used, reachable))
            reachable |= reachable << length * used & mask
            left, take = left - used, take * 2
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for length, used, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += used
            total -= length * used
    return dict(chosen)


class Packer:
    """Packs pieces (document, start, ids, tokens of the document) into sequences."""

    def __init__(self, capacity: int, pool_pieces: int = POOL_PIECES):
        self.capacity = capacity
        self.pool_pieces = pool_pieces
        self.pool: dict[int, deque] = defaultdict(deque)
        self.waiting = 0
        self.tokens = 0

    def _put(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.pool[length].append(piece)
        self.waiting += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].popleft()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= 1
        self.tokens -= length
        return piece

    def add(self, document, ids: bytes) -> Iterator[list[tuple]]:
        """Take in one document; yield the sequences that are complete by now."""
        total, step = len(ids) // ID_BYTES, self.capacity * ID_BYTES
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(document, at // ID_BYTES, ids[at : at + step], total)]
        if whole < len(ids):
            self._put((document, whole // ID_BYTES, ids[whole:], total))
        while self.waiting > self.pool_pieces and self.tokens >= self.capacity:
            yield self._fill(self.capacity)

    def _fill(self, capacity: int) -> list[tuple]:
        """One exactly full sequence; the pool holds at least `capacity` tokens."""
        sequence, gap = [], capacity
        if fitting := [length for length in self.pool if length <= gap]:
            sequence.append(self._take(longest := max(fitting)))
            gap -= longest
        for length, count in fullest_counts({k: len(v) for k, v in self.pool.items()}, gap).items():
            sequence += [self._take(length) for _ in range(count)]
            gap -= length * count
        while gap:  # cut the shortest piece that is longer than the gap
            longer = [length for length in self.pool if length > gap]
            document, start, ids, total = self._take(min(longer) if longer else max(self.pool))
            head = ids[: gap * ID_BYTES]
            sequence.append((document, start, head, total))
            gap -= len(head) // ID_BYTES
            if len(head) < len(ids):
                self._put((document, start + len(head) // ID_BYTES, ids[len(head) :], total))
        return sequence

    def finish(self) -> Iterator[list[tuple]]:
        """The sequences of everything that still waits, the last ones shorter."""
        while self.tokens:
            yield self._fill(min(self.capacity, 1 << self.tokens.bit_length() - 1))


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document of `docs` into sequences of at most `capacity` tokens.

    `capacity` is a power of two. One row per piece: the document's id, `start` (its
    tokens before the piece), `length`, `ids` (little-endian unsigned 32-bit integers),
    `doc_tokens` (end token included), `sequence_id`, and `offset` in that sequence.
    A null or empty text is its end token alone. Repeated rows and rows without an id
    are packed like any other; an empty table gives no rows. Other columns are ignored.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary).encode, Packer(capacity)
        sequence_id = TaskContext.get().partitionId() << 32
        id_type, rows, size = None, [], 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=schema.names
            )

        def sequences() -> Iterator[list[tuple]]:
            nonlocal id_type
            for part in batches:
                id_type = part.schema.field("id").type
                for document, text in zip(part["id"].to_pylist(), part["text"]):
                    yield from packer.add(document, encode(text.as_py()) + end)
            yield from packer.finish()

        for sequence in sequences():
            offset = 0
            for document, start, ids, total in sequence:
                length = len(ids) // ID_BYTES
                rows.append((document, start, length, ids, total, sequence_id, offset))
                offset += length
                size += len(ids)
            sequence_id += 1
            if size > BATCH_BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    return source.mapInArrow(releasing(run), schema)
