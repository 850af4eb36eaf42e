"""Removal of byte strings that an earlier document already has.

A byte goes if a string of :data:`LENGTH` bytes covers it that also starts in a document with a smaller key. Sorting all
suffixes of a corpus would show these strings side by side, but needs many times its size. So suffixes are sampled: of
the short strings within each long one, the one with the least hash is its anchor. Equal long strings have the same
anchor at the same place, wherever they stand, so suffixes fall into buckets by anchor, and a bucket with one document is
dropped at once. What is left is sorted bucket by bucket, and only the bucket at hand is kept in memory. As a bucket's
strings all have its anchor, a short mark stands for it in each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shingles import BYTE, MIX, Powers, distinct
from tidemark.llm.storage import checkpoint

LENGTH = 50
ANCHOR = 17  # bytes; a long string has 34 of them
ANCHOR_BITS = 40  # of an anchor's hash, which name its bucket; the mark tells anchors in a bucket apart
MARK = 4  # bytes: one that UTF-8 never has, so that equal strings have it at the same place, and 21 more bits of the hash


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the string of ``length`` bytes at each position where one starts."""
    base, inverse = Powers.up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * base, out=sums[1:])
    return (sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1]


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring long strings with the same anchor: its bucket, the first string's start, the last's, its own, and its mark."""
    if len(data) < LENGTH:
        return *(np.empty(0, np.int64) for _ in range(4)), np.empty((0, MARK), np.uint8)
    hashes = string_hashes(data, ANCHOR)
    # The leftmost of the least: the mixed hash's upper half, then the place.
    least = (hashes * MIX) & np.uint64(2**64 - 2**32) | np.arange(len(hashes), dtype=np.uint64)
    span, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if span > size:
        least = np.minimum(least[: size - span], least[span - size :])
    place = (least & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    anchor = hashes[place[first]]
    more = (anchor * MIX) >> np.uint64(43)
    mark = np.stack([np.full(len(first), 255), *((more >> np.uint64(bits)) & np.uint64(127) for bits in (0, 7, 14))], axis=1).astype(np.uint8)
    return (anchor >> np.uint64(64 - ANCHOR_BITS)).astype(np.int64), first, np.append(first[1:], len(place)) - 1, place[first], mark


def marked_strings(data: bytes, first: np.ndarray, last: np.ndarray, place: np.ndarray, mark: np.ndarray) -> list[bytes]:
    """The text of each run of long strings, with the mark in place of the anchor."""
    marks = mark.tobytes()
    return [data[a:at] + marks[MARK * i : MARK * i + MARK] + data[at + ANCHOR : b + LENGTH]
            for i, (a, b, at) in enumerate(zip(first.tolist(), last.tolist(), place.tolist()))]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add what is left of each text, judged on the texts as they come, without regard to what else is removed.

    Adds ``kept`` (the remaining bytes of the UTF-8 text), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). A null text
    counts as empty. Keys are whole numbers; rows without one keep their text and remove nothing elsewhere. Rows with the same key are
    copies and treated alike. Existing columns of the added names are replaced; others stay.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumn("_id", F.col(key).cast("long"))
    at, last = docs.columns.index(text), len(docs.columns)

    none = np.empty(0, np.int64)
    long_enough = docs.where("_id is not null").where(F.octet_length(text) >= LENGTH)

    # Copies of an earlier text go as a whole. What they share with others, that text shares too.
    same = Window.partitionBy("same")
    copies = checkpoint(long_enough.select(F.col("_id").alias("id"), F.octet_length(text).cast("long").alias("to"), F.md5(text).alias("same"))
                        .withColumn("first", F.min("id").over(same)).where("id > first").select("id", F.lit(0).cast("long").alias("from"), "to"))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct(anchor_runs(np.frombuffer((t.as_py() or "").encode(), np.uint8))[0]) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([none, *found]))], ["id", "anchor"])

    bucket = Window.partitionBy("anchor")
    shared = (long_enough.select(F.col("_id").alias("id"), text).mapInArrow(anchors, "id long, anchor long")
              .withColumns({"first": F.min("id").over(bucket), "last": F.max("id").over(bucket)}).where("first < last")
              .join(copies.select("id"), "id", "left_anti").groupBy("id").agg(F.collect_set(F.col("anchor").bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("anchors")))

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, starts, strings = [], [], [], []
            for id, value, repeated in zip(*(batch.column(i) for i in (last - 1, at, last))):
                if not repeated.is_valid:
                    continue
                data = value.as_py().encode()
                anchor, first, *others = anchor_runs(np.frombuffer(data, np.uint8))
                known = np.isin(anchor & (2**31 - 1), repeated.values.to_numpy())  # half a hash tells a text's few anchors apart
                ids += [id.as_py()] * int(known.sum())
                found.append(anchor[known])
                starts.append(first[known])
                strings += marked_strings(data, first[known], *(x[known] for x in others))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate([none, *found])), pa.array(np.concatenate([none, *starts])),
                                              pa.array(strings, pa.binary())], ["id", "anchor", "start", "string"])

    # A left join, like the one below, so that Spark shuffles the texts once for both.
    buckets = (docs.join(shared.withColumnRenamed("id", "_of"), F.col("_id") == F.col("_of"), "left").drop("_of").mapInArrow(contexts, "id long, anchor long, start long, string binary")
               .repartition("anchor").sortWithinPartitions("anchor", "id"))
    spans = buckets.mapInArrow(_repeated, "id long, from long, to long").unionByName(copies).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("from", "to"))).alias("_spans"))

    added = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    schema = T.StructType([*docs.schema.fields[:-1], *added.fields])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut((value.as_py() or "").encode(), spans) for value, spans in zip(batch.column(at), batch.column(last))]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: last - 1], *columns], schema.names)

    return docs.join(spans.withColumnRenamed("id", "_of"), F.col("_id") == F.col("_of"), "left").drop("_of").mapInArrow(cut, schema)


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that a smaller id has, from stretches of text in order of anchor and id.

    Of the batches before, only the strings of an anchor that goes on are remembered, each with its first id.
    """
    anchor, known, owners = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        ids, anchors, starts = (batch.column(i).to_numpy() for i in range(3))
        strings = batch.column(3)
        data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
        lengths = np.diff(strings.offsets.to_numpy()) if hasattr(strings, "offsets") else np.array([len(s.as_py()) for s in strings])
        marked = LENGTH - ANCHOR + MARK  # the length of a long string with its mark
        hashes = string_hashes(data, marked)
        begins = np.cumsum(lengths) - lengths
        counts = lengths - marked + 1
        row = np.repeat(np.arange(len(batch)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes, owner = hashes[begins[row] + offset], ids[row]
        if anchors[0] != anchor:
            known, owners = known[:0], owners[:0]
        every, first, group = np.unique(np.concatenate([known, hashes]), return_index=True, return_inverse=True)
        owned = np.concatenate([owners, owner])[first]  # ids ascend within an anchor, so the first is the smallest
        removed = owner > owned[group[len(known) :]]

        edge = np.diff(removed & True, prepend=False) | (offset == 0)
        opens = np.flatnonzero(removed & edge)
        shuts = np.flatnonzero(removed & np.append(~removed[1:] | (offset[1:] == 0), True))
        yield pa.RecordBatch.from_arrays([pa.array(owner[opens]), pa.array(starts[row[opens]] + offset[opens]),
                                          pa.array(starts[row[shuts]] + offset[shuts] + LENGTH)], ["id", "from", "to"])

        anchor = anchors[-1]
        lasting = np.zeros(len(every), bool)
        lasting[group[len(known) :][anchors[row] == anchor]] = True
        if anchors[0] == anchor:
            lasting[group[: len(known)]] = True
        known, owners = every[lasting], owned[lasting]


def _cut(data: bytes, spans: pa.ListScalar) -> tuple[bytes, int, int, int]:
    """The bytes outside the spans, which are sorted by start, and the numbers of bytes, removed bytes and removed runs."""
    kept, end, runs = [], 0, 0
    for span in spans.as_py() or ():
        if span["from"] > end or not runs:
            kept.append(data[end : span["from"]])
            runs += 1
        end = max(end, span["to"])
    kept = b"".join([*kept, data[end:]])
    return kept, len(data), len(data) - len(kept), runs
