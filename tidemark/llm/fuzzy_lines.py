"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared without case, punctuation and spacing. Each gets a SimHash of its words, and lines of nearly the
same words differ in few of its bits. The bits are cut into :data:`BLOCKS` blocks, and every two blocks are a key. In a short line one
changed word flips many bits, so stretches of its words are keys as well: fewer changed words than stretches leave one as it
was. Lines that share a key are linked if their edit similarity, counted in words, is high enough. Of each connected group the first occurrence
stays. Lines of few words only count as repeated if they are exactly the same.

Thousands of copies of one line would give millions of links. Only the groups matter, so lines are first compared with one line
for each key; after that all pairs from different groups are.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import checkpoint

LEAST_WORDS = 5  # shorter lines say too little to tell an edited copy from chance
SIMILARITY = 0.8  # 1 - words added, left out or changed / words of the longer line
MOST_BITS = 12  # by which fingerprints may differ for lines with two equal blocks to be compared
MOST_BITS_STRETCH = 26  # the same for lines with an equal stretch of words
LENGTH_SLACK = 0.1  # lengths in characters may differ by this much more than those in words
BLOCKS, BLOCK_BITS = 3, 21
STRETCH_WORDS, MOST_STRETCHES = 3, 4  # least words in a stretch, and most stretches of a line
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\\x{20000}-\\x{3ffff}]"  # scripts without blanks between words
BETWEEN = " \\t\\r\\x0b\\f" + "".join(f"\\{sign}" for sign in string.punctuation)  # words; listed one by one, which is faster than ranges
EIGHT_COUNTS, TWO_COUNTS = 0x0101010101010101, 0x000000FF000000FF  # the bits of a number that are summed side by side
LETTERS = 127
GROWTH = 1.25  # between the sizes of lines in words by which they are cut


def text_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line that is not blank, without blanks at its ends, with its place, ``doc`` and ``line_no`` (from 0)."""
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line != ''")


def line_words(line: str) -> Column:
    """The words of a line, some of them empty. Case and punctuation don't count.

    In scripts without blanks, every two neighbouring characters count as a word.
    """
    lower = F.lower(line)
    unspaced = (F.octet_length(line) > F.char_length(line)) & F.col(line).rlike(UNSPACED)
    return F.when(unspaced, F.regexp_extract_all(lower, F.lit(f"(?=([^{BETWEEN}]{{2}}))"), F.lit(1))).otherwise(F.split(lower, f"[{BETWEEN}]+"))


def stretches(words: str) -> Column:
    """Hashes of stretches of a line's ``words``.

    Similar lines differ in their number of words by a fifth at most. So their sizes are the same or neighbours, and
    a line cut as for its own size and the one below has stretches as long as those of any similar line.
    """
    n = F.size(words)
    level = F.ceil(F.log((n + 1) / LEAST_WORDS) / F.log(F.lit(GROWTH))) - 1
    found = []
    for below in range(2):
        cut = F.floor(LEAST_WORDS * F.pow(F.lit(GROWTH), F.greatest(level - below, F.lit(0))))
        parts = F.least(F.greatest(F.floor(cut / STRETCH_WORDS), F.lit(2)), F.lit(MOST_STRETCHES))
        length = F.floor(cut / parts).cast("int")
        # From the start and from the end, as a word more or less moves those that are counted from its side.
        for at in range(MOST_STRETCHES // 2):
            found += [F.slice(words, length * at + 1, length), F.slice(words, F.greatest(n - length * (at + 1), F.lit(0)) + 1, length)]
    return F.array(*map(F.xxhash64, found))


def describe_lines(lines: DataFrame) -> DataFrame:
    """One row for each different ``line`` of :data:`LEAST_WORDS` words or more.

    It has the line's ``id``, its ``length``, ``simhash`` and the keys of its ``stretches``. ``letters`` has one letter for each
    word, so that text functions count edits in words.
    """
    split = lines.select(F.xxhash64("line").alias("id"), "line").dropDuplicates(["id"]).select("id", line_words("line").alias("words"))
    hashed = split.select("id", F.octet_length(F.array_join("words", " ")).alias("length"), F.array_remove(
        F.transform("words", lambda word: F.xxhash64(word)), F.xxhash64(F.lit(""))).alias("words"))
    letters = F.array_join(F.transform("words", lambda word: F.char(word.bitwiseAND(F.lit(LETTERS)))), "")
    known = ["id", "length", "letters", "stretches"]
    # Words are dealt out after all else is known of the line, and short lines dropped by a count, so that nothing is computed twice.
    words = hashed.select("id", "length", letters.alias("letters"), stretches("words").alias("stretches"), "words").select(
        *known, F.posexplode_outer("words").alias("at", "word"))
    # A bit of the fingerprint is set if it is in the hashes of most words. One sum counts eight bits of 64 words, then two of any number.
    lanes = [F.sum(F.shiftrightunsigned("word", bit).bitwiseAND(F.lit(EIGHT_COUNTS))).alias(f"lane{bit}") for bit in range(8)]
    counted = words.groupBy(*known, F.shiftright("at", 6).alias("part")).agg(F.count("word").alias("n"), *lanes)
    counted = counted.groupBy(*known).agg(F.sum("n").alias("n"), *(F.sum(
        F.shiftrightunsigned(f"lane{bit % 8}", bit // 8 * 8).bitwiseAND(F.lit(TWO_COUNTS))).alias(f"bit{bit}") for bit in range(32)))
    simhash = F.lit(0).cast("long")
    for bit in range(64):
        ones = F.shiftrightunsigned(f"bit{bit % 32}", bit // 32 * 32).bitwiseAND(F.lit(0xFFFFFFFF))
        simhash = simhash.bitwiseOR(F.shiftleft((ones * 2 > F.col("n")).cast("long"), bit))
    return counted.where(F.col("n") >= LEAST_WORDS).select(*known, simhash.alias("simhash"))


def stretch_keys() -> Column:
    """The keys of a line's stretches, negative to set them apart from those of blocks."""
    return F.transform(F.array_distinct("stretches"), lambda key: key.bitwiseOR(F.lit(-1 << 63)))


def shared_keys(distinct: DataFrame) -> DataFrame:
    """``key`` and ``id`` of lines for each key that several have, with the key's ``hub``, its smallest id."""
    mask = F.lit((1 << BLOCK_BITS) - 1)
    block = [F.shiftrightunsigned("simhash", BLOCK_BITS * i).bitwiseAND(mask) for i in range(BLOCKS)]
    blocks = F.array(*(F.lit(n << 2 * BLOCK_BITS) + F.shiftleft(a, BLOCK_BITS) + b for n, (a, b) in enumerate(combinations(block, 2))))

    keys = distinct.where("length > 0").select(F.explode(F.concat(blocks, stretch_keys())).alias("key"), "id")
    spread = Window.partitionBy("key")
    return keys.withColumns({"hub": F.min("id").over(spread), "_last": F.max("id").over(spread)}).where("hub < _last").drop("_last")


def close(a: str, b: str, stretch: Column, similarity: float) -> Column:
    """Whether lines that share a key, of a ``stretch`` or not, are close enough in length and fingerprint to be compared."""
    bits = F.bit_count(F.col(f"{a}.simhash").bitwiseXOR(F.col(f"{b}.simhash")))
    alike = F.least(f"{a}.length", f"{b}.length") >= F.greatest(f"{a}.length", f"{b}.length") * (similarity - LENGTH_SLACK)
    return alike & (bits <= F.when(stretch, MOST_BITS_STRETCH).otherwise(MOST_BITS))


def similar_lines(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between ids of lines that share a key and are verified to be similar.

    Pairs that earlier links connect already are left out, so the links give all groups but not all pairs.
    """
    shared = checkpoint(shared_keys(distinct))
    pairs = shared.where("id != hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b")).agg((F.min("key") < 0).alias("stretch"))
    first = checkpoint(verified(pairs, distinct, similarity))
    groups = connected_components(first)
    spread = Window.partitionBy("key")
    grouped = shared.join(groups, shared["id"] == groups["node"], "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = grouped.withColumns({"low": F.min("component").over(spread), "high": F.max("component").over(spread)}).where("low < high")
    mixed = checkpoint(mixed.select("key", "id", "component").join(
        distinct.select("id", "length", "simhash", "letters", stretch_keys().alias("stretches")), "id"))
    # All pairs of a key would be many where unlike lines share it, so the comparison is part of the join. Lines that share
    # several stretches are only compared for the least of their keys.
    stretch = F.col("a.key") < 0
    once = ~stretch | (F.col("a.key") == F.array_min(F.array_intersect("a.stretches", "b.stretches")))
    rest = mixed.alias("a").join(mixed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
                                 & F.when(close("a", "b", stretch, similarity) & once, similar("a", "b", stretch, similarity)).otherwise(False))
    return first.unionByName(rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def similar(a: str, b: str, stretch: Column, similarity: float) -> Column:
    """Whether two lines are close, and few enough words are added, left out or changed between them."""
    most = (F.greatest(F.length(f"{a}.letters"), F.length(f"{b}.letters")) * (1 - similarity + 1e-6)).cast("int")
    edits = F.call_function("levenshtein", F.col(f"{a}.letters"), F.col(f"{b}.letters"), most)
    return F.when(close(a, b, stretch, similarity), edits >= 0).otherwise(False)


def verified(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, and whether they share a ``stretch``) whose lines are similar."""
    lines = distinct.select("id", F.struct("length", "simhash", "letters").alias("line"))
    both = pairs.join(lines.toDF("a", "one"), "a").join(lines.toDF("b", "other"), "b")
    return both.where(similar("one", "other", F.col("stretch"), similarity)).select("a", "b")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that an earlier document, or an earlier line of the same one, has exactly or nearly.

    Replaces the text and adds ``n_removed_lines``. The first occurrence, by key and line, stays. Lines of fewer than
    :data:`LEAST_WORDS` words go only if they repeat exactly; blank lines always stay. Null texts and rows without a key stay as they are. Rows with the same key are copies and
    treated alike. An existing column ``n_removed_lines`` is replaced; others stay.
    """
    docs = docs.drop("n_removed_lines")
    lines = text_lines(docs, key, text)
    # Places that tie are rows with equal keys.
    order = Window.partitionBy("id").orderBy("doc", "line_no")
    places = checkpoint(lines.select("doc", "line_no", F.xxhash64("line").alias("id")).withColumn("first", F.rank().over(order) == 1))
    groups = connected_components(similar_lines(checkpoint(describe_lines(lines)), similarity)).withColumnRenamed("node", "id")
    place = F.struct("doc", "line_no")
    copies = checkpoint(places.where("first").select("id", place.alias("place")).join(groups, "id"))
    kept = copies.groupBy("component").agg(F.min("place").alias("kept"))
    later = copies.join(kept, "component").where("place != kept").select("place.*")
    removed = places.where("not first").select("doc", "line_no").unionByName(later).groupBy("doc").agg(
        F.collect_set("line_no").alias("_removed")).withColumnRenamed("doc", "_doc")
    stays = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_removed", at))
    return docs.join(removed, F.col(key) == F.col("_doc"), "left").withColumns({
        text: F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(stays, "\n")),
        "n_removed_lines": F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long")}).drop("_doc", "_removed")
