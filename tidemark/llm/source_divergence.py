"""How the words of each source differ from those of its language and of the language's other sources.

A term is a run of letters and non-ASCII characters, with A to Z in lower case. Each language keeps the terms that
occur in at least ``MIN_DOCUMENTS`` of its documents. A share is the smoothed part that a term has in the kept terms
of a source or language, in billionths and at least 1. Two shares p and q diverge by (p - q)^2 / q, rounded down.

The terms that a source uses most above its language are found with a dominance skyband. Divergence grows with the
count in the source, falls with the count in the language, and ties go to the earlier term. So a term with k others
that are at least as good in all three can't be among the first k, whatever the totals are. Each partition drops such
terms, and only the rest is joined to the totals and ranked. No source has to fit in one task.

Null text, language or source counts as empty. Repeated rows count each time. A source without terms still takes part.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpoint

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARE_STEPS = 3  # a share has nine decimal digits, three for each step of its division
ENTRIES = 500_000  # counts that a task holds before it passes them on
CELLS = 2_000_000  # in a block of terms by sources

# Letters in lower case and the bytes of non-ASCII characters stay; all else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_documents`` of each ``lang, source, term``, in partial sums."""

    def passed_on(found: dict) -> pa.RecordBatch:
        langs, sources, terms, counts, documents = [], [], [], [], []
        for (lang, source), (total, seen) in found.items():
            langs += [lang] * len(total)
            sources += [source] * len(total)
            terms += total
            counts += total.values()
            documents += map(seen.__getitem__, total)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array(counts, pa.int64()), pa.array(documents, pa.int64())],
            names=["lang", "source", "term", "n", "n_documents"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, entries = {}, 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms = text.as_py().encode().translate(TERM_BYTES).split()
                total, seen = found.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                entries -= len(total)
                total.update(terms)
                seen.update(set(terms))
                entries += len(total)
                if entries >= ENTRIES:
                    yield passed_on(found)
                    found, entries = {}, 0
        yield passed_on(found)

    return documents.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, n_documents long")


def skyband(counts: DataFrame, k: int) -> DataFrame:
    """The rows of each partition that fewer than ``k`` others of their ``lang`` and ``source`` dominate.

    A row dominates another if its ``n`` is at least as high, its ``lang_n`` at least as low and its ``term`` earlier.
    """

    def retained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        for batch in batches:
            keep = []
            for lang, source, level, term in zip(*(batch[c].to_pylist() for c in ("lang", "source", "lang_n", "term"))):
                if (lang, source) != group:
                    # A Fenwick tree over language counts: each node holds the k earliest terms of its range. Rows
                    # come by falling count, so every row that dominates this one is already there.
                    group, earliest, top = (lang, source), {}, 1
                while top < level:
                    earliest[2 * top] = list(earliest.get(top, ()))
                    top *= 2
                dominating, node = 0, level
                while node and dominating < k:
                    dominating += bisect_left(earliest.get(node, ()), term)
                    node &= node - 1
                keep.append(dominating < k)
                node = level if dominating < k else top + 1
                while node <= top:
                    terms = earliest.setdefault(node, [])
                    insort(terms, term)
                    del terms[k:]
                    node += node & -node
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = counts.sortWithinPartitions("lang", "source", F.desc("n"), "lang_n", "term")
    return ordered.mapInArrow(retained, counts.schema)


def share(count: str, total: str) -> Column:
    """The smoothed share of ``count`` in ``total``, in billionths, of a language with ``n_terms`` terms."""
    return F.expr(f"1 + 1000000000BD * ({count} + 1) div ({total} + n_terms)")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As :func:`share`, with the number of terms in ``totals``. Divides in steps, so that no product overflows."""
    quotient, rest = 0, counts + 1
    for _ in range(SHARE_STEPS):
        digits, rest = np.divmod(rest * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def summed_divergences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``, the divergence of ``source`` from ``item`` over all terms, for every two sources of a language.

    The names and totals of all sources go to every task. The result has a row for each two sources of a language, so
    that list is far smaller than the result.
    """
    sources = {}
    for row in groups.select("lang", "source", (F.col("total") + F.col("n_terms")).alias("total")).collect():
        names, totals = sources.setdefault(row.lang, ([], []))
        names.append(row.source)
        totals.append(row.total)

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Table]]:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = table.filter(pc.equal(table["lang"], lang))
            size = max(1, CELLS // len(sources[lang][0]))
            for start in range(0, len(rows), size):
                yield lang, rows.slice(start, size)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in blocks(batch):
                names, totals = sources[lang]
                found = rows["found"].combine_chunks()
                at = np.repeat(np.arange(len(rows)), pc.list_value_length(found))
                found = found.flatten()
                counts = np.zeros((len(rows), len(names)), np.int64)
                counts[at, pc.index_in(found.field("source"), pa.array(names, pa.string()))] = found.field("n")
                p = shares(counts, np.array(totals, np.int64))
                for source, own in zip(names, p.T):
                    value = ((own[:, None] - p) ** 2 // p).sum(0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names), pa.array(value)],
                        names=["lang", "source", "item", "value"])

    terms = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("found"))
    partial = terms.select("lang", "found").mapInArrow(add, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, top: int = TOP_TERMS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each ``lang`` and ``source``, what it diverges from and in which terms, by falling ``value``.

    ``part`` is ``pair`` for the other sources of the language, all of them, and ``term`` for the ``top`` terms that
    have a greater share in the source than in the language. ``item`` is the other source or the term.
    """
    documents = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    counts = checkpoint(
        count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
        .withColumns({"lang_n": F.sum("n").over(same_term), "n_documents": F.sum("n_documents").over(same_term)})
        .where(F.col("n_documents") >= min_documents).drop("n_documents"))

    per_lang = (counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
                .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total")))
    per_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = checkpoint(documents.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left")
                        .join(per_lang, "lang", "left").na.fill(0))

    term_shares = skyband(counts, top).join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), share("n", "total").alias("p"),
        share("lang_n", "lang_total").alias("q")).where("p > q")
    terms = term_shares.withColumn("value", F.expr("(p - q) * (p - q) div q")).drop("p", "q")

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source", F.lit("pair").alias("part")).join(others, "lang").where("source != item")
             .join(summed_divergences(counts, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", rank]
    return pairs.select(*columns).unionByName(terms.select(*columns).where(F.col("rank") <= top))
