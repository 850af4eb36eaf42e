"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets is high enough. All sets are put in one
order, rare shingles first. Two similar sets then share shingles within a short prefix of each, and share more of
them in a longer one. Each document picks the prefix length with the least estimated cost: where its
shingles are common, it posts a longer prefix, and a partner must share correspondingly more before it is verified.

Thousands of edited copies of one text would give millions of links. Only the groups matter, so links are first sought
through one document for each shared shingle; after that only pairs from different groups are left to compare. Sketches
tell most of them apart inside the join, as where many unlike documents share a passage. No link between different groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import shingle_hashes, shingle_set
from tidemark.llm.storage import checkpoint

PERCENT = 80  # least similarity
MOST_MATCHES = 16  # shingles that a partner may be asked to share
VERIFY_COST = 200.0  # of one comparison, in posted shingles
BROADCAST_PAIRS = 1_000_000  # whose ids may go to every task, at most 16 MB
SKETCH_BITS = 1024  # tell sets of up to about twice as many shingles apart
COUNTED_SHINGLES = 4_000_000  # held by a task while it counts
FREQUENT_SHINGLES = 1_000_000  # whose frequency is told to every task; all others count as rare


def frequent_shingles(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent shingles of all documents, ascending, and about how many documents have them.

    Tasks count in portions and pass on what occurs more than once in a portion. The result only orders shingles, so
    an error in it costs time, never a link; :data:`FREQUENT_SHINGLES` bounds it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            counts = np.diff(np.append(starts, len(hashes)))
            more = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(hashes[starts[more]].view(np.int64)), pa.array(counts[more])], ["shingle", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.append(shingle_hashes(value.as_py() or ""))
                size += len(held[-1])
                if size >= COUNTED_SHINGLES:
                    yield repeated()
                    held, size = [], 0
        if size:
            yield repeated()

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n > 2").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    hashes, n = top["shingle"].to_numpy().astype(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def prefix(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The shingles to post for a set.

    A similar set shares at least ``percent`` of this one. So it shares one of the rarest ``n - shared + 1``, two of
    the rarest ``n - shared + 2``, and so on. Each candidate costs a comparison, and is found through as many postings.
    """
    n = len(shingles)
    others = np.zeros(n, np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        others = np.where(frequent[at] == shingles, counts[at], 0)
    order = np.lexsort((shingles, others))
    first = n - -(-percent * n // 100) + 1
    matches = np.arange(1, min(MOST_MATCHES, n - first + 1) + 1)
    postings = np.cumsum(others[order])[first + matches - 2]
    best = int(np.argmin(matches + postings + VERIFY_COST * postings / matches))
    return shingles[order[: first + best]]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of :data:`SKETCH_BITS` parts of all hashes, whether the set has an odd number of them, packed in 64-bit integers.

    Each shingle that only one of two sets has changes one bit, so sketches differ in no more bits than the sets do in shingles.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """For each document its number of distinct shingles and the smallest key it reaches by links.

    Returns the key, ``n_shingles`` and ``component_id``. Words are runs of anything but ASCII white space, with A to Z
    in lower case. A shingle has five words; a shorter text is one shingle; a text without words, or a null one, has none
    and is linked with nothing. Repeated rows are returned each; rows without a key form groups, but never name them.
    """
    frequent, counts = frequent_shingles(docs, text)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, prefixes, sketches = [], [], [], []
            for value in batch.column(1):
                shingles = shingle_set(value.as_py() or "")
                posted = prefix(shingles, frequent, counts, percent) if len(shingles) else shingles
                sizes.append(len(shingles))
                marks.append(hashlib.blake2b(shingles, digest_size=16).digest())
                prefixes.append(posted.astype(np.int64))
                sketches.append(parity_sketch(shingles))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                                              pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))], names=names)

    names = ["id", "n_shingles", "same", "prefix", "sketch"]
    described = checkpoint(docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        describe, "id long, n_shingles long, same binary, prefix array<long>, sketch array<long>"))
    # Documents with the same set are one from here on.
    classes = described.where("n_shingles > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("class"), F.min_by("prefix", "id").alias("prefix"), F.first("n_shingles").alias("size"))
    postings = classes.select(F.col("class").alias("id"), F.col("size").cast("int").alias("size"),
                              (F.col("size") - F.size("prefix")).cast("int").alias("rest"), F.explode("prefix").alias("shingle"))
    shared = checkpoint(postings.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n"))
    classes = described.where("n_shingles > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("class"), F.first("sketch").alias("sketch"))

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    first = F.min("id").over(Window.partitionBy("shingle"))
    last = F.max("id").over(Window.partitionBy("shingle"))
    found, groups = None, None
    for hub in (first, last, None):
        grouped = shared.withColumn("component", F.col("id")) if groups is None else shared.join(
            groups, shared["id"] == groups["node"], "left").select(shared["*"], F.coalesce("component", "id").alias("component"))
        pairs = _candidates(grouped, hub, percent, classes.select(F.col("class").alias("id"), "sketch"))
        links = _verified(pairs, texts, percent)
        found = checkpoint(links if found is None else found.unionByName(links))
        groups = checkpoint(connected_components(found))
    classes = classes.join(groups, classes["class"] == groups["node"], "left").select(
        F.col("same"), F.coalesce("component", "class").alias("component"))
    return described.join(classes, "same", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _candidates(postings: DataFrame, hub: Column | None, percent: int, sketches: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` from different groups that share enough posted shingles.

    What two sets share beyond the shingles both have posted is, for one of them, all in its ``rest``. With a ``hub``, each
    document is only paired with the hub of a shingle that it shares most with, and half as many will do, since a hub is not
    one for all that it shares. Without a hub, all pairs are found whose sizes and ``sketches`` allow enough similarity.
    """
    spread = Window.partitionBy("shingle")
    mixed = postings.withColumns({"low": F.min("component").over(spread), "high": F.max("component").over(spread)}).where(
        "low < high").drop("low", "high")
    if hub is None:
        mixed = checkpoint(mixed.join(sketches, "id"))
    else:
        hubs = mixed.withColumn("hub", hub).where("id = hub").drop("hub")
    a, b = mixed.alias("a"), (mixed if hub is None else hubs).alias("b")
    different = F.col("a.component") < F.col("b.component") if hub is None else F.col("a.component") != F.col("b.component")
    alike = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    if hub is None:
        apart = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_BITS // 64))
        alike &= (100 + percent) * apart <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & different & alike).groupBy(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count("*").alias("shared"), F.first(
            F.ceil(percent * (F.col("a.size") + F.col("b.size")) / (100 + percent)) - F.greatest("a.rest", "b.rest")).alias("needed"))
    if hub is None:
        return pairs.where("shared >= needed").select("a", "b")
    return pairs.where("2 * shared >= needed").groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose texts are similar enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, seen = [], {}
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = a.as_py(), b.as_py()
                if b not in seen:
                    seen = {b: shingle_set(b)}
                one, other = shingle_set(a), seen[b]
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    pairs = checkpoint(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:  # then only the texts of these pairs are shuffled
        texts = texts.join(F.broadcast(ids), "id", "left_semi")
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")
