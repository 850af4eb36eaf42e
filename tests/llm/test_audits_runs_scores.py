"""Source divergence, periodic runs and quality scores against brute force and held-out labels, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import kernel_quality, periodic_runs, source_divergence

DOCS = "doc_id long, text string, lang string, source string, item string, statistics string"


def sample_texts(seed: int, n: int) -> list[str]:
    made = random.Random(seed)
    vocabulary = ["".join(made.choices("abcdefghé", k=made.randint(1, 4))) for _ in range(120)]
    return [" ".join(made.choices(vocabulary, weights=range(1, 121), k=made.randint(0, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    made = random.Random(3)
    rows = [(i, text, made.choice(["en", "de"]), made.choice("abbbb"), "x", "y") for i, text in enumerate(sample_texts(1, 150))]
    odd = [(200, None, None, None, None, None), (201, "", "en", "c", None, None), (202, "One two", "", "a", None, None),
           (None, "UP up Up Éé 1x2", "en", None, None, None), rows[0], rows[0]]
    return spark.createDataFrame(rows + odd, DOCS).repartition(5)


def divergence_by_hand(rows, top: int, least: int) -> set[tuple]:
    counts, found, groups = {}, {}, set()
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", row.text or "")]
        counts.setdefault((lang, source), Counter()).update(terms)
        found.setdefault(lang, Counter()).update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in found[lang].items() if n >= least]
        others = [s for at, s in groups if at == lang]

        def shares(sources):
            n = {t: sum(counts[lang, s][t] for s in sources) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        def value(term, of):
            return (own[term] - of[term]) ** 2 // of[term]

        own, whole = shares([source]), shares(others)
        pairs = [(-sum(value(t, shares([s])) for t in kept), s) for s in others if s != source]
        terms = [(-value(t, whole), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result |= {(lang, source, part, item, -minus, rank) for rank, (minus, item) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("top", [1, 7, 200])
def test_divergence_equals_a_plain_count(docs, top):
    found = [tuple(row) for row in source_divergence.audit_sources(docs, top=top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == divergence_by_hand(docs.collect(), top, 3)


def test_divergence_of_an_empty_table_is_empty(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_a_partition_keeps_what_few_others_dominate(spark):
    made = random.Random(5)
    rows = [("en", made.choice("ab"), f"t{i:03}", made.randint(1, 6), made.randint(6, 20)) for i in range(400)]
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long").coalesce(1)

    def dominated(row):
        return sum(o[1] == row[1] and o[2] < row[2] and o[3] >= row[3] and o[4] <= row[4] for o in rows)

    assert {tuple(row) for row in source_divergence.skyband(counts, 3).collect()} == {r for r in rows if dominated(r) < 3}


def test_shares_of_huge_counts_are_exact():
    counts, total = 7 * 10**14 + 3, 9 * 10**15 + 7
    assert source_divergence.shares(np.array([counts]), np.array([total]))[0] == 1 + 10**9 * (counts + 1) // total


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                part = words[start : at + period]
                shorter = any(part[d:] == part[:-d] for d in range(1, period))
                if len(part) >= max(6, 4 * period) and not shorter:
                    runs.append((start, len(part), period))
                start = at + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_every_period():
    made = random.Random(7)
    for _ in range(1500):
        words = made.choices(range(made.choice([1, 2, 3, 5])), k=made.randint(0, 90))
        at, loop = made.randint(0, len(words)), made.choices(range(4), k=made.randint(1, 30))
        words[at:at] = (loop * 7)[: made.randint(1, 7 * len(loop))]
        assert periodic_runs.find_runs(np.array(words, np.int64)) == runs_by_hand(words)


def test_runs_collapse_to_their_first_period(spark):
    long = " ".join(str(i) for i in range(50_000))
    texts = {1: "say " + "na na \n hey " * 5 + "bye", 2: "no " * 6, 3: "no " * 5, 4: None, 5: "", 6: long, 7: "x y x y " * 3}
    table = spark.createDataFrame([(k, v, "kept") for k, v in [*texts.items(), (1, texts[1])]], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in periodic_runs.collapse_runs(table).collect()}
    assert [tuple(run) for run in rows[1].repetition.runs] == [(1, 15, 3)] and rows[1].repetition.collapsed == "say na na hey bye"
    assert {k: row.repetition.collapsed for k, row in rows.items() if k > 1} == {
        2: "no", 3: "no no no no no", 4: "", 5: "", 6: long, 7: "x y"}
    assert rows[4].text is None and rows[5].runs == "kept"
    assert periodic_runs.collapse_runs(table.limit(0)).count() == 0


def test_scores_tell_unseen_good_texts_from_shouted_ones(spark):
    texts = sample_texts(9, 900)
    rows = [(i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, float(i % 3 > 0)) for i, text in enumerate(texts) if text]
    table = kernel_quality.add_statistics(spark.createDataFrame(rows, "doc_id long, text string, label double").repartition(3))
    model = kernel_quality.fit(table.where("doc_id < 600"), F.col("doc_id") % 4 == 0)
    odd = kernel_quality.add_statistics(spark.createDataFrame([(1, None), (2, ""), (3, "word " * 200_000)], "doc_id long, text string"))
    scored = kernel_quality.score(table, model).where("doc_id >= 600").collect()
    assert np.mean([(row.score >= 0.5) == (row.label == 1) for row in scored]) > 0.97
    assert all(0 <= row.score <= 1 for row in [*scored, *kernel_quality.score(odd, model).collect()])


def test_scores_without_labels_are_even(spark):
    table = kernel_quality.add_statistics(spark.createDataFrame([(1, "a b", 1.0)], "doc_id long, text string, label double"))
    assert kernel_quality.fit(table.limit(0), F.lit(False)) is None
    assert kernel_quality.score(table, None).first().score == 0.5
    assert kernel_quality.score(table, kernel_quality.fit(table, F.lit(False))).count() == 1


def test_calibration_never_falls():
    values, scores = kernel_quality.pooled(np.arange(5.0), np.array([0, 0.6, 0.2, 0.2, 1]), np.array([1, 1, 2, 1, 1.0]))
    assert np.allclose(scores, [0, 0.3, 1]) and np.allclose(values, [0, 2, 4])
