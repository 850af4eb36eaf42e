"""Language of web pages by Bayesian fusion of evidence.

A page's text gives a likelihood for each language, by its byte trigrams. Three further kinds of evidence are weighed by what
the corpus shows: the language that the markup declares, by how often pages of each language declare it; and the host and
the last part of its address, by the languages of their other pages. A host's shares are smoothed towards those of its address suffix,
and these towards the whole corpus, so a host with few pages says little by itself. All shares come from grouped sums.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_column
from tidemark.llm.main_text import main_text
from tidemark.llm.storage import checkpoint

TRAINING_TEXTS = 400  # different texts of each language that the trigram model is fitted to, those with the smallest hashes
BUCKETS = 1 << 16
MOST_EVIDENCE = 30.0  # trigrams of a text are not independent: it counts as so many at most
SMOOTHING = 5.0  # pages
DECLARED = re.compile(r"<html[^>]*?\blang\s*=\s*[\"']?\s*([a-zA-Z]+)", re.IGNORECASE)


def trigrams(text: str) -> np.ndarray:
    """The bucket of each byte trigram of the text in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def fit_trigrams(labelled: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Every labelled language, and the log probability of each bucket in each, from a bounded number of different texts for each."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.lower(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    chosen = rows.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= TRAINING_TEXTS).drop("place")
    samples = rows.join(F.broadcast(chosen), ["language", "hash"], "left_semi").groupBy("language", "hash").agg(F.min("text").alias("text")).collect()
    languages = sorted({row.language for row in samples})
    counts = np.full((len(languages), BUCKETS), 0.1)
    for row in samples:
        counts[languages.index(row.language)] += np.bincount(trigrams(row.text), minlength=BUCKETS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``language`` and ``language_probability`` to pages, and drop their html.

    A page without text is judged by the other evidence; one without any gets the corpus's most common language. Null urls
    count as one host without a name. Without languages, as when there are no labels, both columns are null. Existing columns of
    these names are replaced; other columns and repeated rows stay. The rows without html are checkpointed.
    """
    pages = pages.drop("language", "language_probability")
    kept = [c for c in pages.columns if c != html]
    if not languages:
        return pages.select(*kept).withColumns({"language": F.lit(None).cast("string"), "language_probability": F.lit(None).cast("double")})

    def evidence(column: pa.Array) -> pa.Array:
        rows = []
        for page in column:
            page = page.as_py() or ""
            found, text = DECLARED.search(page), main_text(page)
            logs = np.zeros(len(languages))
            if text:
                buckets = trigrams(text)
                logs = model[:, buckets].mean(axis=1) * min(len(buckets), MOST_EVIDENCE)
            shares = np.exp(logs - logs.max())
            declared = found[1].lower() if found else ""
            rows.append({"declared": declared if declared in languages else "", "shares": (shares / shares.sum()).tolist()})
        return pa.array(rows, pa.struct([("declared", pa.string()), ("shares", pa.list_(pa.float64()))]))

    kind = T.StructType.fromDDL("declared string, shares array<double>")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    rows = checkpoint(add_column(pages, "_evidence", kind, html, evidence).select(*kept, "_evidence.*").withColumnsRenamed(
        {"declared": "_declared", "shares": "_shares"}).withColumn("_host", host).withColumn("_suffix", F.substring_index("_host", ".", -1)))

    each = range(len(languages))
    sums = lambda name: [F.sum(F.get("_shares", F.lit(i))).alias(f"{name}{i}") for i in each]
    total = rows.agg(*sums("n")).first()
    corpus = [((total[i] or 0) + 1) / (sum(n or 0 for n in total) + len(languages)) for i in each]
    declared = {(row._declared, i): row[f"n{i}"] for row in rows.groupBy("_declared").agg(*sums("n")).collect() for i in each}

    suffixes, hosts = rows.groupBy("_suffix").agg(*sums("_s")), rows.groupBy("_host").agg(*sums("_h"))
    joined = rows.join(suffixes, "_suffix").join(hosts, "_host")

    def smoothed(sums: list[Column], towards: list[Column]) -> list[Column]:
        whole = sum(sums[1:], sums[0]) + SMOOTHING
        return [(part + SMOOTHING * share) / whole for part, share in zip(sums, towards)]

    own = [F.get("_shares", F.lit(i)) for i in each]
    suffix = smoothed([F.col(f"_s{i}") for i in each], [F.lit(share) for share in corpus])
    priors = smoothed([F.greatest(F.col(f"_h{i}") - own[i], F.lit(0.0)) for i in each], suffix)  # by the host's other pages
    weights = []
    for i in each:
        says = F.lit(1.0)
        for value in ["", *languages]:
            rate = ((declared.get((value, i)) or 0) + 1) / ((total[i] or 0) + len(languages) + 1)
            says = F.when(F.col("_declared") == value, rate).otherwise(says)
        weights.append(own[i] * says * priors[i])
    named = F.array(*(F.struct(weight.alias("weight"), F.lit(name).alias("name")) for weight, name in zip(weights, languages)))
    judged = joined.withColumn("_weights", named).withColumn("_best", F.array_max("_weights"))
    every = F.aggregate("_weights", F.lit(0.0), lambda sum, one: sum + one["weight"])
    return judged.select(*kept, F.col("_best.name").alias("language"), (F.col("_best.weight") / every).alias("language_probability"))
