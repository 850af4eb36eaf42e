"""Quality of documents by weak supervision.

Instead of demanding that a document passes every rule, each rule votes for or against its quality, or abstains.
No labels are needed: expectation-maximisation estimates from the votes alone how accurate each rule is and how
common good documents are, and every document gets the probability that it is good. Rules overlap: bad text offends
several that look at the same fault in different ways, so a single rule that errs on unusual but good text is outvoted.

All steps are DataFrame functions. The votes of the corpus are reduced to a count for each combination of votes,
at most ``3 ** len(RULES)`` rows, before the accuracies are estimated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpoint

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals",
            "n_near_repeat_words", "n_copied_words", "n_symbol_words", "n_capital_words")
STRETCH = 1000  # words; any text repeats more of its words the longer it gets, so they are compared within such stretches
COPIED = 8  # words that only a copy has in common with an earlier place, however long the text is

# Each rule: a share of two measures, up to where it votes for quality, and from where against. Between them the
# rule abstains. The limits follow common practice for web text in Latin script.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "symbol_words": ("n_symbol_words", "n_words", 0.15, 0.3),
    "symbol_characters": ("n_symbols", "word_chars", 0.03, 0.06),
    "repeated_words": ("n_near_repeat_words", "n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "few_different_words": ("n_words", "n_distinct_words", 2.5, 4.0),
    "capitals": ("n_capitals", "word_chars", 0.1, 0.3),
    "capital_words": ("n_capital_words", "n_words", 0.4, 0.6),
    "long_words": ("word_chars", "n_words", 7.0, 10.0),
}

GOOD = "good"
# Kinds of bad text, each with the rules that it offends. Words longer than usual only support other evidence.
FAULTS = {
    "symbols": ("symbols", "symbol_words", "symbol_characters"),
    "repetition": ("repeated_words", "repeated_lines", "few_different_words"),
    "shouting": ("capitals", "capital_words"),
}
KINDS = (GOOD, *FAULTS)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of the whole text; a null or empty text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier line), ``n_repeat_words`` (in a window of three words that occurs again in the text),
    ``n_distinct_words`` (of each stretch of :data:`STRETCH` words, added up), ``n_capitals`` (A to Z), ``n_near_repeat_words`` (in a
    window of three that occurs again in the same stretch) and, in texts of several stretches, ``n_copied_words`` (that
    start :data:`COPIED` words which occur before), ``n_symbol_words`` (with a symbol) and ``n_capital_words`` (with two
    capitals in a row). Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, windows, repeated = F.col("_words"), F.col("_windows"), F.col("_repeated")
    stretch = lambda at: at - at % STRETCH
    runs = F.slice(F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + i) for i in range(1, COPIED)))),
                   F.lit(1), F.size(words) - COPIED + 1)
    has_word = lambda line: line.rlike(f"[^{SPACE}]")
    counted = df.drop(*MEASURES).withColumns({
        "_words": F.array_remove(F.split(body, f"[{SPACE}]+"), ""),
        "_lines": F.filter(F.split(body, "\n"), has_word),
        "n_symbols": F.char_length(F.regexp_replace(body, f"[^{SYMBOLS}]++", "")).cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(body, "[^A-Z]++", "")).cast("long"),
        "n_symbol_words": F.regexp_count(body, F.lit(f"[{SYMBOLS}][^{SPACE}]*+")).cast("long"),
        "n_capital_words": F.regexp_count(body, F.lit(f"[A-Z][A-Z][^{SPACE}]*+")).cast("long"),
    }).withColumns({
        # Equal windows are neighbours once sorted.
        "_windows": F.sort_array(F.slice(F.transform(words, lambda word, at: F.struct(
            F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("window"), at.alias("at"))),
            F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))),
        "n_words": F.size("_words").cast("long"),
        "n_distinct_words": F.size(F.array_distinct(F.transform(words, lambda word, at: F.xxhash64(stretch(at), word)))).cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).withColumn("_repeated", F.filter(windows, lambda window, at: F.coalesce(
        (window["window"] == F.get(windows, at - 1)["window"]) | (window["window"] == F.get(windows, at + 1)["window"]),
        window["window"] == F.get(windows, at - 1)["window"], window["window"] == F.get(windows, at + 1)["window"],
        F.lit(False))))
    # Repeated windows are still in order, so the next one in the same stretch is a neighbour as well.
    same = lambda window, other: F.coalesce((window["window"] == other["window"]) & (stretch(window["at"]) == stretch(other["at"])), F.lit(False))
    near = F.filter(repeated, lambda window, at: same(window, F.get(repeated, at - 1)) | same(window, F.get(repeated, at + 1)))
    covered = lambda windows: F.size(F.array_distinct(F.flatten(F.transform(
        windows, lambda window: F.array(window["at"], window["at"] + 1, window["at"] + 2))))).cast("long")
    several = F.col("n_words") > STRETCH
    return counted.withColumn("n_repeat_words", covered(repeated)).withColumns({
        "n_near_repeat_words": F.when(several, covered(near)).otherwise(F.col("n_repeat_words")),
        "n_copied_words": F.when(several, F.size(runs) - F.size(F.array_distinct(runs))).otherwise(0).cast("long")}).drop(
        "_words", "_lines", "_windows", "_repeated")


def vote(rule: str) -> Column:
    """A rule's vote on measured rows: 1 for quality, -1 against, 0 if it abstains, as on a text without words."""
    part, whole, good, bad = RULES[rule]
    share = F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)


def cast_votes(measured: DataFrame) -> DataFrame:
    """Measured rows with a column of votes for each rule, which replaces any of that name."""
    return measured.withColumns({rule: vote(rule) for rule in RULES})


@dataclass(frozen=True)
class VoteModel:
    """For good documents, and for each kind of bad ones, their share and how often each rule that votes is against.

    Kinds matter because most bad text has one of the :data:`FAULTS`: shouting is no reason to expect repetition as well.
    """

    share: dict[str, float]
    against: dict[str, dict[str, float]]

    def likelihood(self, kind: str) -> Column:
        """The joint probability of a kind and the votes, on rows with a column of votes for each rule."""
        log = F.lit(math.log(self.share[kind]))
        for rule, rate in self.against[kind].items():
            log = log + F.when(F.col(rule) == 1, math.log(1 - rate)).when(F.col(rule) == -1, math.log(rate)).otherwise(0.0)
        return F.exp(log)

    def probability(self) -> Column:
        """The posterior probability that such a row is good."""
        return self.likelihood(GOOD) / sum((self.likelihood(kind) for kind in FAULTS), self.likelihood(GOOD))


def estimate_accuracies(votes: DataFrame, rounds: int = 25, least_change: float = 1e-3) -> VoteModel:
    """Fit the model to rows with a column of votes for each rule, by expectation-maximisation.

    Every vote pattern weighs as many documents as have it. The start is that four of five documents are good and offend
    one rule in ten, while a bad one offends most rules on its fault. All that is taken as given is that rules are better than
    chance: at most half of their votes on good text are against it, and at least half of those on text with their fault.
    Rates stay within 0.001 and 0.999, so rare votes or an empty table give no infinite odds.
    """
    patterns = checkpoint(votes.groupBy(*RULES).count()).coalesce(1)
    model = VoteModel({kind: 0.8 if kind == GOOD else 0.2 / len(FAULTS) for kind in KINDS},
                      {kind: {rule: 0.9 if rule in FAULTS.get(kind, ()) else 0.1 for rule in RULES} for kind in KINDS})

    def rate(part: float | None, whole: float | None, before: float, least: float = 0.001, most: float = 0.999) -> float:
        return min(most, max(least, ((part or 0) + before) / ((whole or 0) + 1)))

    total = patterns.agg(F.sum("count")).first()[0]
    weight = F.col("count") * F.col("_likelihood") / F.col("_all")
    sums = [F.sum(weight).alias("weight")]
    for rule in RULES:
        sums += [F.sum(F.when(F.col(rule) == -1, weight)).alias(f"{rule}_against"),
                 F.sum(F.when(F.col(rule) != 0, weight)).alias(f"{rule}_votes")]
    for _ in range(rounds):
        likelihoods = F.array(*(model.likelihood(kind) for kind in KINDS))
        rows = {KINDS[row["_kind"]]: row for row in patterns.withColumn("_likelihoods", likelihoods).withColumn(
            "_all", F.aggregate("_likelihoods", F.lit(0.0), lambda a, b: a + b)).select(
            "*", F.posexplode("_likelihoods").alias("_kind", "_likelihood")).groupBy("_kind").agg(*sums).collect()}
        if not rows:
            break
        before, model = model, VoteModel(
            {kind: rate(rows[kind]["weight"], total, model.share[kind]) for kind in KINDS},
            {kind: {rule: rate(rows[kind][f"{rule}_against"], rows[kind][f"{rule}_votes"], model.against[kind][rule],
                               least=0.5 if rule in FAULTS.get(kind, ()) else 0.001, most=0.5 if kind == GOOD else 0.999)
                    for rule in RULES} for kind in KINDS})
        if max(abs(model.share[kind] - before.share[kind]) for kind in KINDS) < least_change:
            break
    return model


def base_failed() -> Column:
    """Whether a measured text is too short to judge, or mostly repeats itself, nearby or far apart."""
    return (F.col("n_words") < 50) | (2 * F.col("n_near_repeat_words") > F.col("n_words")) | (4 * F.col("n_copied_words") > F.col("n_words"))


def mostly_repeated() -> Column:
    """A plainer rule than :func:`base_failed`, which fails most texts of book length too: words repeated anywhere count."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, model: VoteModel | None = None, threshold: float = 0.2, failed: Column | None = None) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to measured rows.

    Only what is bad with a probability over ``1 - threshold`` is rejected, so good text is lost rarely. What ``failed`` says,
    by default :func:`base_failed`, is rejected whatever the votes.

    Without a model, one is fitted to these very rows. They are checkpointed, so pass only columns that are needed. Existing columns with the names of
    rules or of the result are replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    voted = checkpoint(cast_votes(measured))
    model = model or estimate_accuracies(voted)
    return voted.withColumns({"base_failed": base_failed() if failed is None else failed, "good_probability": model.probability()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold)).drop(*RULES)
