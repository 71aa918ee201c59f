"""Passages that an earlier document already has, removed byte by byte.

The suffixes of all texts are put into buckets and one bucket is sorted at a time, as in a
suffix array that is built in blocks. What keeps the buckets small is a difference cover: of
every `PERIOD` places in a text only those in `COVER` are samples, and yet any two suffixes
have a sample at the same distance from their starts. So two suffixes can only tie over
`length` bytes if samples of theirs tie, which is settled first. Suffixes without such a
sample are never moved or sorted.

Texts are packed into slices of some megabytes and stored once. What moves between tasks
are sorted fingerprints of a slice's suffixes, and one bit for each in return.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.joins import join_counted
from basketry.llm.tokens import mix
from basketry.session import shared_dir

#: The differences of these numbers give every number below PERIOD.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
SLICE_BYTES = 4 << 20
#: Slices that are written, and later read, at a time; Parquet would gather a hundred before it looks at their size.
SLICES_AT_ONCE = 4
BUCKET_BYTES = 8 << 20
#: Up to this many bytes of answers are sent to every task instead of shuffling the slices.
BROADCAST_BYTES = 64 << 20
#: Bits of a sample's fingerprint besides those of its bucket. Samples only choose what is sorted, so a rare false tie costs time alone.
SAMPLE_BITS = 32
LAST = np.int64(2**63 - 1)

SLICE = "slice string, ids array<long>, ends array<long>, data binary"
ASKED = "bucket long, slice string, prints binary, owners binary"
ANSWER = "slice string, bucket long, bits binary"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the documents of a task into slices of about SLICE_BYTES, by id; a longer text has its own."""
    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def row(held: list) -> pa.RecordBatch:
        held.sort(key=lambda d: (d[0] is None, d[0] or 0))
        ids, texts = zip(*held)
        ends = np.cumsum([len(t) for t in texts])
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{part}-{number}"]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())), pa.array([b"".join(texts)], pa.binary())],
            ["slice", "ids", "ends", "data"],
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.append((doc_id, text.as_buffer().to_pybytes() if text.is_valid else b""))
            size += len(held[-1][1])
            if size >= SLICE_BYTES:
                yield row(held)
                number, held, size = number + 1, [], 0
    if held:
        yield row(held)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse."""
    found = []
    for base in (_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64))):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        found.append(np.cumprod(steps, dtype=np.uint64))
    return found[0], found[1]


class Suffixes:
    """The texts of one slice and fingerprints of what stands at their places."""

    def __init__(self, ids: list, ends: list, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        self.ends = np.asarray(ends, np.int64)
        # A document without an id comes after all others.
        self.ids = np.array([LAST if i is None else i for i in ids], np.int64)
        power, self.inverse = _powers((len(data) >> 20) + 1 << 20)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        self.sums[1:] = _VALUES[self.bytes]
        self.sums[1:] *= power[: len(data)]
        np.cumsum(self.sums, out=self.sums)

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The row of the document that holds each place."""
        return np.searchsorted(self.ends, at, "right")

    def whole(self, at: np.ndarray, length: int) -> np.ndarray:
        """Those places from which `length` bytes lie in one document."""
        return at[at + length <= self.ends[self.owner(at)]]

    def prints(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit fingerprint of the `length` bytes from each place, wherever that is."""
        return mix((self.sums[at + length] - self.sums[at]) * self.inverse[at])

    def samples(self, length: int) -> np.ndarray:
        """The places of the difference cover, counted from the start of each text."""
        starts, sizes = np.r_[0, self.ends[:-1]], np.diff(self.ends, prepend=0)
        cover = (np.arange(sizes.max(initial=0) // PERIOD + 1)[:, None] * PERIOD + np.array(COVER)).ravel()
        counts = np.searchsorted(cover, sizes - length, "right")
        return np.concatenate([start + cover[:count] for start, count in zip(starts, counts)])


@dataclass
class Keys:
    """The distinct fingerprints of some places, in order, as asked for bucket by bucket."""

    values: np.ndarray
    of_place: np.ndarray
    #: The row of the first document that has each; rows are in the order of their ids.
    first: np.ndarray
    starts: np.ndarray
    bits: int

    @staticmethod
    def of(prints: np.ndarray, owner: np.ndarray, bucket_bits: int, bits: int) -> Keys:
        values, first, of_place = np.unique(prints >> np.uint64(64 - bucket_bits - bits), return_index=True, return_inverse=True)
        starts = np.searchsorted(values, np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(bits)) if bucket_bits else np.zeros(1, np.int64)
        return Keys(values, of_place, owner[first], np.r_[starts, len(values)], bits)

    def buckets(self) -> Iterator[tuple[int, slice]]:
        for bucket in np.flatnonzero(np.diff(self.starts)):
            yield int(bucket), slice(self.starts[bucket], self.starts[bucket + 1])

    def answers(self, found: list[dict] | None) -> np.ndarray:
        """For each fingerprint the bit that its bucket returned."""
        bits = {a["bucket"]: a["bits"] for a in found or []}
        parts = [np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=rows.stop - rows.start) for bucket, rows in self.buckets()]
        return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, so that the half-empty upper planes of small numbers compress away."""
    return zlib.compress(np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), 1)


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _sample_keys(texts: Suffixes, length: int, bucket_bits: int) -> tuple[np.ndarray, Keys]:
    at = texts.samples(length - PERIOD + 1)
    return at, Keys.of(texts.prints(at, length - PERIOD + 1), texts.owner(at), bucket_bits, min(SAMPLE_BITS, 64 - bucket_bits))


def _suffix_keys(texts: Suffixes, length: int, bucket_bits: int, tied: list[dict] | None) -> tuple[np.ndarray, Keys]:
    """The suffixes with a sample that another document has too."""
    at, keys = _sample_keys(texts, length, bucket_bits)
    several = np.zeros(len(keys.values), bool)
    several[keys.of_place[texts.owner(at) != keys.first[keys.of_place]]] = True
    near = at[(keys.answers(tied) | several)[keys.of_place]]
    # A sample speaks for the suffixes that start less than PERIOD places before it.
    change = np.zeros(len(texts.bytes) + 1, np.int32)
    np.add.at(change, np.maximum(near - PERIOD + 1, 0), 1)
    np.add.at(change, near + 1, -1)
    places = texts.whole(np.flatnonzero(np.cumsum(change[:-1], dtype=np.int32) > 0), length)
    return places, Keys.of(texts.prints(places, length), texts.owner(places), bucket_bits, 64 - bucket_bits)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list, Suffixes, list]]:
    for batch in batches:
        for row in range(batch.num_rows):
            name, ids, ends, data, *answers = (column[row].as_py() for column in batch.columns)
            yield name, ids, Suffixes(ids, ends, data), answers


def _asking(length: int, bucket_bits: int, suffixes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, texts, answers in _slices(batches):
            keys = (_suffix_keys(texts, length, bucket_bits, *answers) if suffixes else _sample_keys(texts, length, bucket_bits))[1]
            rows = list(keys.buckets())
            prints = [_planes(np.diff(keys.values[part], prepend=np.uint64(0))) for _, part in rows]
            owners = [_planes(texts.ids[keys.first[part]].view(np.uint64)) if suffixes else None for _, part in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int64()), pa.array([name] * len(rows), pa.string()), pa.array(prints, pa.binary()), pa.array(owners, pa.binary())],
                ["bucket", "slice", "prints", "owners"],
            )

    return run


def _sorted_bucket(table: pa.Table) -> pa.Table:
    """Sort the fingerprints of one bucket and tell each slice which of its own tie.

    Samples tie with those of any other slice, suffixes only with those of a smaller document.
    """
    prints = [np.cumsum(_from_planes(p.as_py()), dtype=np.uint64) for p in table["prints"]]
    every = np.concatenate(prints)
    order = np.argsort(every, kind="stable")
    heads = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0])
    count = np.diff(np.r_[heads, len(every)])
    tied = np.empty(len(every), bool)
    if table["owners"].null_count:
        tied[order] = np.repeat(count > 1, count)
    else:
        owners = np.concatenate([_from_planes(o.as_py()).view(np.int64) for o in table["owners"]])[order]
        tied[order] = owners > np.repeat(np.minimum.reduceat(owners, heads), count)
    parts = np.split(tied, np.cumsum([len(p) for p in prints])[:-1])
    return pa.table([table["slice"], table["bucket"], pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())], ["slice", "bucket", "bits"])


def _with_answers(slices: DataFrame, asked: DataFrame, name: str) -> DataFrame:
    """Sort the buckets one at a time and give each slice its answers as one more column."""
    found = asked.groupBy("bucket").applyInArrow(_sorted_bucket, ANSWER).groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)).checkpoint()
    size = found.agg(F.sum(F.aggregate(name, F.lit(0).cast("long"), lambda total, a: total + F.length(a["bits"]) + 16))).first()[0] or 0
    return slices.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, "slice", "left")


def _removing(length: int, bucket_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, texts, (tied, earlier) in _slices(batches):
            places, keys = _suffix_keys(texts, length, bucket_bits, tied)
            own, first = texts.ids[texts.owner(places)], texts.ids[keys.first][keys.of_place]
            gone = places[keys.answers(earlier)[keys.of_place] | (own > first)]
            change = np.zeros(len(texts.bytes) + 1, np.int32)
            change[gone] += 1
            change[gone + length] -= 1
            covered = np.cumsum(change[:-1], dtype=np.int32) > 0
            spans, kept = [], []
            for start, end in zip(np.r_[0, texts.ends[:-1]], texts.ends):
                edges = np.flatnonzero(np.diff(covered[start:end].astype(np.int8), prepend=0, append=0))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(texts.bytes[start:end][~covered[start:end]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(np.diff(texts.ends, prepend=0), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return run


def store_slices(texts: DataFrame, folder: str) -> DataFrame:
    """Pack texts (id, text) into slices and store them, so that a slice is the same whenever it is read again."""
    options = {"compression": "zstd", "parquet.block.row.count.limit": SLICES_AT_ONCE}
    texts.mapInArrow(_packed, SLICE).write.options(**options).parquet(folder)
    return texts.sparkSession.read.schema(SLICE).parquet(folder)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove from each text all that lies in a string of `length` bytes which also starts in a document with a smaller id.

    Texts are taken as UTF-8, null ones as empty, and strings are judged on the input. Ids are
    whole numbers; rows that share one, and rows without one, which come last, remove nothing
    from each other. An empty table gives no rows. `length` must exceed PERIOD.

    Returns one row per input row: doc_id, n_bytes, spans (the removed byte ranges, as start and
    end) and kept (the remaining bytes). These may begin or end within a character.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be more than {PERIOD}")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # A copy of a whole text is covered by the first one, and adds nothing to what others are compared with.
    same = ["size", "hash", "check"]
    keyed = texts.withColumns({"size": F.octet_length("text").cast("long"), "hash": F.xxhash64("text"), "check": F.hash("text")})
    order = F.coalesce("id", F.lit(int(LAST)))
    several = keyed.where(F.col("size") >= length).groupBy(*same).agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    known = join_counted(keyed, several, same, "left")
    later = F.coalesce(order > F.col("first"), F.lit(False))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    copies = known.where(later).select(F.col("id").alias("doc_id"), F.col("size").alias("n_bytes"), whole.alias("spans"), F.lit(b"").alias("kept"))
    slices = store_slices(known.where(~later).select("id", "text"), f"{shared_dir(spark)}/slices-{uuid.uuid4().hex}")
    total = slices.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bucket_bits = (total // BUCKET_BYTES).bit_length()
    sampled = _with_answers(slices, slices.mapInArrow(_asking(length, bucket_bits, False), ASKED), "tied")
    sorted_once = _with_answers(sampled, sampled.mapInArrow(_asking(length, bucket_bits, True), ASKED), "earlier")
    return sorted_once.select("slice", "ids", "ends", "data", "tied", "earlier").mapInArrow(
        _removing(length, bucket_bits), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    ).union(copies)
