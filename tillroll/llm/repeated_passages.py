"""Removing passages that occurred before, byte by byte, across all documents.

A byte goes when a string of `length` bytes covers it that also starts earlier: in a
document with a smaller id, or further up in the same one.

Sorting every suffix of a large corpus is out of reach, and most of its text occurs once.
So the search for equal strings is cut into buckets:

1. Every string of `length` bytes has one q-gram of least hash in it. Equal strings have
   the same one, so strings are bucketed by it. Neighbouring strings share a bucket and
   travel as one unit, a start and a count.
2. A bucket that holds a single unit is done, unless its q-gram returns within the unit.
   Units that are equal as a whole are settled by their hash.
3. What is left in a bucket is sorted by bucket-pointer refinement: positions are bucketed
   by their first bytes, and buckets are refined by the bucket identifiers of later
   offsets, which doubles the compared length each time and reuses the last refinement.
4. A bucket with too many units for one task is settled string by string in a distributed
   aggregation instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import BYTE_VALUES, running_sums, span_hashes, text_blocks
from tillroll.llm.storage import Scratch

GRAM = 20

# Units of one bucket that a task refines at most.
BUCKET_UNITS = 20_000

# Bytes of text that are refined together.
REFINED_BYTES = 1 << 20
PART_ROWS = 2048

_UNITS = "bucket long, key long, id long, start int, count int, loops boolean"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:size], before[width - 1 : width - 1 + size])


def text_units(data: np.ndarray, sums: np.ndarray, begin: int, end: int, length: int) -> tuple[np.ndarray, ...]:
    """(bucket, key, start, count, loops) of the units of data[begin:end], starts from 0.

    `loops` tells that the bucket's q-gram occurs more than once in the unit, which may then
    hold equal strings itself.
    """
    width = length - GRAM + 1
    places = np.arange(begin, end - GRAM + 1)
    grams = span_hashes(sums, places, places + GRAM)
    buckets = window_minima(grams, width)
    changes = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    starts = np.concatenate(([0], changes))
    counts = np.diff(np.append(starts, len(buckets)))
    if counts.max() > width:  # a repetitive text has one least q-gram for long
        pieces = -(-counts // width)
        first = np.repeat(starts, pieces)
        inner = np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + counts, pieces)
        starts = first + inner * width
        counts = np.minimum(ends - starts, width)
    at, covered = begin + starts, counts + width - 1
    before = np.cumsum(covered) - covered
    inside = np.arange(covered.sum()) + np.repeat(starts - before, covered)
    loops = np.add.reduceat((grams[inside] == np.repeat(buckets[starts], covered)).astype(np.int32), before) > 1
    return buckets[starts], span_hashes(sums, at, at + counts + length - 1), starts, counts, loops


def find_units(texts: DataFrame, length: int) -> DataFrame:
    """The units of all texts of (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch["text"]):
                long_enough = np.flatnonzero(np.diff(offsets) >= length)
                if not len(long_enough):
                    continue
                sums = running_sums(data, BYTE_VALUES)
                found = [text_units(data, sums, offsets[k], offsets[k + 1], length) for k in long_enough]
                owner = np.repeat(ids[row + long_enough], [len(f[0]) for f in found])
                bucket, key, start, count, loops = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(key.view(np.int64)), pa.array(owner, pa.int64()),
                     pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(loops)],
                    names=["bucket", "key", "id", "start", "count", "loops"],
                )

    return texts.mapInArrow(run, _UNITS)


def settle_units(units: DataFrame, bucket_units: int) -> DataFrame:
    """What is known of each unit from its bucket and key alone.

    `state` 0: an equal unit starts earlier, so the whole unit is repeated. 1: the unit needs
    comparing with itself and others of its bucket. 2: the same, in a bucket of more than
    `bucket_units` different units. Units that cannot hold a repeated string have no row.
    """
    def result(rows: np.ndarray, state: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[0]), pa.array(rows[1]), pa.array(rows[2], pa.int32()), pa.array(rows[3], pa.int32()),
             pa.array(np.full(rows.shape[1], state), pa.int32())],
            names=["bucket", "id", "start", "count", "state"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # bucket, key, id and start of the row before
        held: list[np.ndarray] = []  # different units of the bucket that is not over yet
        wide = False

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal wide
            if held:
                rows = np.concatenate(held, axis=1)
                if wide or rows.shape[1] > 1 or rows[4].any():
                    yield result(rows, 2 if wide else 1)
            held.clear()
            wide = False

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("bucket", "id", "start", "count", "loops")])
            keys = batch["key"].to_numpy()
            new_bucket = np.append(last is None or last[0] != rows[0][0], rows[0][1:] != rows[0][:-1])
            new_key = new_bucket | np.append(last is None or last[1] != keys[0], keys[1:] != keys[:-1])
            # A repeated document row gives the same unit again, which repeats nothing.
            again = np.append(last is not None and last[2:] == (rows[1][0], rows[2][0]),
                              (rows[1:3, 1:] == rows[1:3, :-1]).all(0)) & ~new_key
            last = rows[0][-1], keys[-1], rows[1][-1], rows[2][-1]
            rows, new_key, new_bucket = rows[:, ~again], new_key[~again], new_bucket[~again]
            if not new_key.all():
                yield result(rows[:, ~new_key], 0)
            different, begins = rows[:, new_key], np.flatnonzero(new_bucket[new_key])
            if not len(begins):
                held.append(different)
            else:
                held.append(different[:, : begins[0]])
                yield from close()
                whole = different[:, begins[0] : begins[-1]]  # buckets that end in this batch
                size = np.repeat(np.diff(begins), np.diff(begins))
                if (large := size > bucket_units).any():
                    yield result(whole[:, large], 2)
                if (small := ~large & ((size > 1) | (whole[4] > 0))).any():
                    yield result(whole[:, small], 1)
                held.append(different[:, begins[-1] :])
            if sum(h.shape[1] for h in held) > bucket_units:
                wide = True
                yield result(np.concatenate(held, axis=1), 2)
                held.clear()
        yield from close()

    ordered = units.repartition("bucket").sortWithinPartitions("bucket", "key", "id", "start")
    return ordered.mapInArrow(run, "bucket long, id long, start int, count int, state int")


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """For each position a bucket identifier; equal ones begin equal strings of `length`.

    Positions closer than `length` to the end have no meaning.
    """
    size = len(data)
    padded = np.concatenate((data, np.zeros(length, np.uint8))).astype(np.uint64)
    known = min(4, length)
    first = np.zeros(size, np.uint64)
    for k in range(known):
        first = first << np.uint64(8) | padded[k : k + size]
    pointers = np.unique(first, return_inverse=True)[1].astype(np.uint64)
    while known < length:
        step = min(known, length - known)
        later = np.concatenate((pointers[step:], np.zeros(step, np.uint64)))
        pointers = np.unique(pointers << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64)
        known += step
    return pointers


def repeated_runs(strings: list[bytes], counts: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(unit, first string, number) of the runs of strings that an earlier one equals.

    Unit k holds counts[k] strings of `length` bytes, one from each of its first bytes.
    """
    pointers = refine(np.frombuffer(b"".join(strings), np.uint8), length)
    begins = np.cumsum([0, *map(len, strings[:-1])])
    unit = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(unit)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = pointers[begins[unit] + within]
    _, first, which = np.unique(own, return_index=True, return_inverse=True)
    repeated = first[which] < np.arange(len(own))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)) | np.concatenate(
        ([False], (unit[1:] != unit[:-1]) & repeated[1:] & repeated[:-1], [False])))
    return [(int(unit[a]), int(within[a]), int(b - a)) for a, b in zip(edges[:-1], edges[1:]) if repeated[a]]


def compare_buckets(contested: DataFrame, length: int) -> DataFrame:
    """Repeated strings among contested units (bucket, id, start, count, string)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, PART_ROWS)
                at += part.num_rows
                if sum(p["string"].nbytes for p in waiting) >= REFINED_BYTES:
                    # Whole buckets only: the last one may go on in this part.
                    table = pa.Table.from_batches(waiting)
                    buckets = table["bucket"].to_numpy()
                    whole = int(np.searchsorted(buckets, buckets[-1]))
                    if buckets[-1] != part["bucket"][0].as_py():
                        whole = len(buckets)
                    if whole:
                        yield result(table.slice(0, whole))
                        waiting = table.slice(whole).to_batches()
                waiting.append(part)
        if waiting:
            yield result(pa.Table.from_batches(waiting))

    def result(units: pa.Table) -> pa.RecordBatch:
        runs = np.array(repeated_runs(units["string"].to_pylist(), units["count"].to_numpy(), length), np.int64)
        unit, first, number = runs.reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [pa.array(units["id"].to_numpy()[unit]), pa.array(units["start"].to_numpy()[unit] + first, pa.int32()),
             pa.array(number, pa.int32())],
            names=["id", "start", "count"],
        )

    ordered = contested.repartition("bucket").sortWithinPartitions("bucket", "id", "start")
    return ordered.mapInArrow(run, "id long, start int, count int")


def compare_strings(contested: DataFrame, length: int) -> DataFrame:
    """The same for buckets of any size: every string is a row, grouped by its digest."""
    string = F.substring("string", F.col("k") + 1, F.lit(length))
    strings = contested.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("count") - 1))).select(
        F.md5(string).alias("digest"), "id", (F.col("start") + F.col("k")).alias("start")
    )
    first = strings.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = strings.join(first.where("n > 1"), "digest").where(F.struct("id", "start") > F.col("first"))
    return later.select("id", "start", F.lit(1).alias("count"))


def cut(texts: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """(row, text, n_bytes, n_removed, n_spans, kept) of each text of (row, id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = (text.as_py() or "").encode("utf-8")
                parts, at, gone, number = [], 0, 0, 0
                for run_ in runs.as_py() or ():
                    start, end = run_["start"], run_["start"] + run_["count"] + length - 1
                    if start > at or not number:
                        parts.append(data[at:start])
                        number += 1
                        at = start
                    gone += max(0, end - at)
                    at = max(at, end)
                totals.append(len(data))
                removed.append(gone)
                spans.append(number)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(x, pa.int64()) for x in (totals, removed, spans)), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    runs = repeated.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("runs"))
    joined = texts.join(runs, "id", "left")
    return joined.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated(docs: DataFrame, scratch: Scratch, length: int = 100, id_column: str = "doc_id",
                    text_column: str = "text", bucket_units: int = BUCKET_UNITS) -> DataFrame:
    """Every document row without the bytes of strings that occurred before.

    Returns the id, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept`, the
    remaining bytes. Null texts are empty; texts shorter than `length` stay whole. Ids are
    integers. Rows without an id, and rows that share an id but not a text, have no place
    in the order and stay whole; rows repeated with equal text count as one document and
    give equal results.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    unclear = scratch.save(
        texts.groupBy("id").agg(F.min(version).alias("low"), F.max(version).alias("high"))
        .where("low <> high AND id IS NOT NULL").select("id"), "unclear"
    )
    ordered = texts.where("id IS NOT NULL").join(unclear, "id", "left_anti")

    units = scratch.save(settle_units(find_units(ordered, length), bucket_units), "units")
    open_units = units.where("state > 0")
    offset = F.octet_length  # positions count bytes
    wanted = open_units.groupBy("id").agg(F.collect_list(F.struct("bucket", "start", "count", "state")).alias("units"))
    contested = scratch.save(
        ordered.where(offset("text") >= length).join(wanted, "id")
        .select("id", F.col("text").cast("binary").alias("data"), F.explode("units").alias("u"))
        .select("u.bucket", "id", "u.start", "u.count", "u.state",
                F.substring("data", F.col("u.start") + 1, F.col("u.count") + (length - 1)).alias("string"))
        .dropDuplicates(["bucket", "id", "start"]),
        "contested",
    )
    repeated = scratch.save(
        units.where("state = 0").select("id", "start", "count")
        .union(compare_buckets(contested.where("state = 1"), length))
        .union(compare_strings(contested.where("state = 2"), length)).distinct(),
        "repeated",
    )
    scratch.drop("units", "contested")
    return cut(texts, repeated.join(unclear, "id", "left_anti"), length).withColumnRenamed("id", id_column)
