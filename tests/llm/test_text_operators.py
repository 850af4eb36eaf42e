"""Text operators against brute force and exact round trips, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_pair, components, fuzzy_lines, jaccard_join, packing, quality_votes, repeated_spans

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(seed: int, n: int) -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghij", k=made.randint(2, 7))) for _ in range(n)]


def edited(text: list[str], at: int) -> str:
    return " ".join([*text[:at], "changed", *text[at + 1 :]])


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    base, other, passage = words(1, 120), words(2, 90), " ".join(words(3, 60))
    return {
        1: " ".join(base), 2: edited(base, 50), 3: " ".join(base), 4: edited(base, 70), 5: " ".join(other) + "\n" + passage,
        6: " ".join(words(4, 80)) + "\n" + passage, 7: None, 8: "", 9: " \n\t ", 10: "one two", 11: "ONE  two", 12: "é " * 200,
        13: " ".join(words(5, 30_000)), 14: "x" * 5000, None: " ".join(base),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(key, text, "en", None, 1) for key, text in texts.items()]
    return spark.createDataFrame([*rows, rows[4]], DOCS).repartition(3).withColumnRenamed("source", "size")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_matches_the_library_and_decodes_to_the_text(docs, empty):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_pair.read_ranks(ranks_path()), special_tokens={})
    rows = byte_pair.decode_ids(byte_pair.encode_texts(docs, ranks_path()), ranks_path()).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert byte_pair.encode_texts(empty, ranks_path()).count() == 0


def test_bpe_extends_an_encoding_exactly():
    encoder, made = byte_pair.encoder(ranks_path()), random.Random(6)
    for _ in range(300):
        text, more = ("".join(made.choices("ab  \n't1é.-日", k=made.randint(0, 20))) for _ in range(2))
        ids, = encoder.encode([text])
        assert [byte_pair.extend_encoding(encoder, text, ids, more)] == encoder.encode([text + more])


def fewest_bins(sizes: list[int], capacity: int) -> int:
    best = len(sizes)

    def place(at: int, bins: list[int]) -> None:
        nonlocal best
        if at == len(sizes):
            best = min(best, len(bins))
        elif len(bins) < best:
            for i, room in enumerate(bins):
                if room >= sizes[at]:
                    place(at + 1, [*bins[:i], room - sizes[at], *bins[i + 1 :]])
            place(at + 1, [*bins, capacity - sizes[at]])

    place(0, [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    made = random.Random(7)
    for _ in range(100):
        sizes = [made.randint(2, 14) for _ in range(made.randint(1, 8))]
        plan = packing.complete_bins(dict(Counter(sizes)), 20)
        assert all(sum(pattern) <= 20 for pattern, _ in plan)
        assert Counter({size: n for size, n in Counter(size for pattern, times in plan for size in pattern * times).items()}) == Counter(sizes)
        assert sum(times for _, times in plan) == fewest_bins(sizes, 20)


def test_packed_pieces_hold_whole_documents_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.cut_documents(docs, path)).collect()
    sequences, found = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        found.setdefault(row.doc_id, set()).add((row.piece, row.start, tuple(row.token_ids)))
        assert row.length == len(row.token_ids) and row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert [i for _, _, part in sorted(found[row.doc_id]) for i in part] == ids
    assert packing.pack(packing.cut_documents(empty, path)).count() == 0


class Recorded:
    """A tokeniser that notes how many characters it is given."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.given = tokenizer, 0

    def encode_batch_fast(self, texts: list[str], **options):
        self.given += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_known_words_are_not_encoded_again_for_a_sign_behind_them():
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(["marshland été house"])
    encoder.tokenizer = Recorded(encoder.tokenizer)
    encoder.encode(["marshland, été! house?"])
    assert encoder.tokenizer.given <= 5


def test_words_have_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up for the test: signs, marks and blanks in places where words could be cut wrongly.
    parts = ["a", "don", "'s", "'S", "'", ".", "...", "1", "23", "\u0301", "J\u030c", "İ", "É", "ß", "×", "÷", "ŉ", "Σ", "я", "字", "\xa0", "\t", "-", "_", "½", "<", "\u0338",
             "\U0001f600", "Ⴀ", "ǅ", " ", "  ", "\n"]
    made = random.Random(22)
    texts = ["", " ", *("".join(made.choices(parts, k=made.randint(1, 12))) for _ in range(5000))]
    expected = [np.array(found.ids, "<u4").tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    encoder = packing.WordIds(path)
    assert encoder.encode(texts[:2000]) + encoder.encode(texts[2000:]) == expected
    assert encoder.encode([]) == [] and encoder.encode([""]) == [b""]


def test_measures_match_a_plain_count(docs):
    for row in quality_votes.measure(docs).collect():
        found, lines = re.findall(r"[^\x20\x09-\x0D]+", row.text or ""), [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols, row.n_symbol_words, row.n_capital_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated), sum((row.text or "").count(x) for x in "#*$%&|<>"),
            sum(bool(re.search(r"[#*$%&|<>]", word)) for word in found), sum(bool(re.search("[A-Z]{2}", word)) for word in found))


def test_plain_base_rule_counts_repeats_at_any_distance(spark):
    """A long text of few different words fails it, as do short ones."""
    made = random.Random(15)
    texts = [" ".join(made.choices(words(16, 40), k=20_000)), " ".join(words(17, 20_000)), " ".join(words(18, 49)), " ".join(words(18, 50)), None]
    docs = quality_votes.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {row.doc_id: row for row in quality_votes.judge(docs, failed=quality_votes.mostly_repeated()).collect()}
    assert {key: row.base_failed for key, row in rows.items()} == {
        key: row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words for key, row in rows.items()}
    assert [rows[key].base_failed for key in range(5)] == [True, False, True, False, True]


@pytest.mark.parametrize("unusual", [2, 20])
def test_a_single_rule_is_outvoted(spark, unusual):
    """Good texts that offend one rule stay, whether they are 1 or 10 % of the corpus, while bad ones go."""
    plain = [" ".join(words(i, 150)) for i in range(200 - unusual)]
    tagged = [" ".join(f"#{w}" if at % 8 == 0 else w for at, w in enumerate(words(i, 150))) for i in range(500, 500 + unusual)]
    refrain = ["\n".join([*(" ".join(words(i + at, 20)) for at in range(9)), *["la la"] * 6]) for i in range(700, 700 + unusual)]
    bad = [" ".join(f"{w}%%%" for w in words(i, 150)) for i in range(10)] + [" ".join(words(i, 150)).upper() for i in range(10)]
    measured = quality_votes.measure(spark.createDataFrame(list(enumerate(plain + tagged + refrain + bad)), "doc_id long, text string"))
    against = quality_votes.cast_votes(measured).where(f"doc_id between {len(plain)} and {len(plain) + 2 * unusual - 1}").collect()
    assert all(sum(row[rule] == -1 for rule in quality_votes.RULES) == 1 for row in against)
    assert {row.doc_id for row in quality_votes.judge(measured).where("kept").collect()} == set(range(len(plain) + 2 * unusual))


def test_votes_tell_good_text_from_several_kinds_of_bad(spark, empty):
    good = [" ".join(words(i, 150)) for i in range(200)]
    bad = [" ".join(f"{w}%%%" for w in words(i, 150)) for i in range(10)] + [" ".join(words(i, 150)).upper() for i in range(10)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(good + bad)], "doc_id long, text string")
    kept = {row.doc_id for row in quality_votes.judge(quality_votes.measure(docs)).where("kept").collect()}
    assert kept == set(range(200))
    assert quality_votes.judge(quality_votes.measure(empty)).count() == 0


def test_votes_do_not_depend_on_length(spark):
    """Prose of a few thousand made-up words, common ones most often: a book is as good as a page, unless it is one chapter again and again."""
    vocabulary, made = sorted(set(words(13, 12_000))), random.Random(14)
    weights = [1 / (i + 20) for i in range(len(vocabulary))]
    prose = lambda n: " ".join(made.choices(vocabulary, weights, k=n))
    texts = [prose(400) for _ in range(200)] + [prose(100_000) for _ in range(4)] + [" ".join([prose(3000)] * 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measured = quality_votes.measure(docs)
    book = measured.where("doc_id = 200").first()
    assert book.n_words > 4 * len(set(texts[200].split())) and book.n_repeat_words > book.n_near_repeat_words
    assert {row.doc_id for row in quality_votes.judge(measured).where("kept").collect()} == set(range(204))


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    def shingles(text: str | None) -> frozenset:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()

    sets = {key: shingles(text) for key, text in texts.items() if key is not None}
    group = {key: key for key in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    rows = jaccard_join.near_duplicates(docs).where("doc_id is not null").collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in rows} == {(key, len(sets[key]), group[key]) for key in sets}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_near_duplicates_among_many_with_one_passage(spark):
    """Unlike texts with a long common passage stay apart, and similar ones among them are found, also through a chain."""
    passage = words(20, 60)
    texts = {i: [*passage, *words(1000 + i, 20)] for i in range(150)}
    for i in range(0, 150, 10):
        texts[200 + i] = [*texts[i][:-2], "other", "end"]
        texts[400 + i] = ["new", "start", *texts[200 + i][2:]]
    docs = spark.createDataFrame([(key, " ".join(text)) for key, text in texts.items()], "doc_id long, text string")
    sets = {key: {tuple(text[i : i + 5]) for i in range(len(text) - 4)} for key, text in texts.items()}
    group = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(3):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 30 <= len(links) < 100
    assert {row.doc_id: row.component_id for row in jaccard_join.near_duplicates(docs).collect()} == group


def test_sketches_differ_no_more_than_their_sets():
    made = np.random.default_rng(21)
    for n in (0, 1, 5, 100, 3000):
        common, one, other = (made.integers(0, 2**64, size, np.uint64) for size in (n, n // 7, n // 5))
        a, b = (jaccard_join.parity_sketch(np.concatenate([common, part])) for part in (one, other))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(one) + len(other)


def test_sketches_tell_long_unlike_texts_apart():
    made = np.random.default_rng(22)
    passage = made.integers(0, 2**64, 50, np.uint64)
    for n in (400, 1000, 2000):
        a, b = (jaccard_join.parity_sketch(np.concatenate([passage, made.integers(0, 2**64, n, np.uint64)])) for _ in range(2))
        allowed = (100 - jaccard_join.PERCENT) * 2 * (n + 50) / (100 + jaccard_join.PERCENT)
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) > allowed


def test_repeated_strings_match_a_table_of_all_strings(docs, texts, empty):
    first, expected = {}, {}
    for key in sorted(key for key in texts if key is not None):
        data = (texts[key] or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], key) < key:
                gone.update(range(at, at + 50))
        expected[key] = (bytes(b for at, b in enumerate(data) if at not in gone), len(gone), sum(at - 1 not in gone for at in gone))
    rows = repeated_spans.remove_repeats(docs).collect()
    assert {row.doc_id: (row.kept, row.n_removed, row.n_spans) for row in rows if row.doc_id is not None} == expected
    assert len(rows) == docs.count()
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_strings_of_a_bucket_are_passed_on_without_its_anchor():
    data = " ".join(words(23, 2000)).encode()
    anchor, *runs = repeated_spans.anchor_runs(np.frombuffer(data, np.uint8))
    whole = sum(last - first + repeated_spans.LENGTH for first, last in zip(*runs[:2]))
    assert sum(map(len, repeated_spans.marked_strings(data, *runs))) == whole - 13 * len(anchor)


@pytest.mark.parametrize("few", [0, 100_000])
def test_groups_do_not_depend_on_how_links_are_dealt_out(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i % 10 != 9] + [(50, 5), (50, 25), (60, 60)], "a long, b long")
    groups = {row.node: row.component for row in components.connected_components(links).collect()}
    assert groups == {i: 0 if i // 10 in (0, 2) else i // 10 * 10 for i in range(40)} | {50: 0}


def test_few_links_are_grouped_without_a_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        groups = components.connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
        assert groups.rdd.getNumPartitions() <= 2
        assert sorted(map(tuple, groups.collect())) == [(1, 1), (2, 1), (3, 1)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_lines_keep_the_first_occurrence(spark, empty):
    line, other = " ".join(words(8, 60)), " ".join(words(9, 40))
    near = edited(line.split(), 30)
    rows = [(1, f"{line}\nshort line", 5), (2, f"{other}\n{near}\nshort line", 5), (3, line.upper() + "!\n", 5), (4, None, 5), (5, "", 5), (None, line, 5)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, line int")
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in fuzzy_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: (other, 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), None: (line, 0)}
    assert fuzzy_lines.remove_repeated_lines(empty).count() == 0


def test_similar_lines_are_found_behind_an_unlike_one(spark):
    """Three lines share a key whose smallest id is unlike the others, which are still compared."""
    lines = [(1, "abcdefghij"), (2, "mnopqrstuv"), (3, "mnopqrstuw")]
    alike = spark.createDataFrame(lines, "id long, letters string").selectExpr("*", "60 as length", "7L as simhash", "array(-1L) as stretches")
    assert [set(row) for row in fuzzy_lines.similar_lines(alike, 0.8).collect()] == [{2, 3}]


def test_most_lines_with_several_edits_are_removed(spark):
    """Copies with one to three words changed, added or left out, as long as four fifths of the words stay."""
    made = random.Random(4)
    rows, copies = [], {}
    for n in (10, 12, 15, 20, 30, 60):
        for edits in range(1, min(3, n // 5) + 1):
            for _ in range(400):
                line = ["".join(made.choices("abcdefghij", k=made.randint(3, 8))) for _ in range(n)]
                near = list(line)
                for at in sorted(made.sample(range(n), edits), reverse=True):
                    near[at : at + 1] = made.choice([["changed"], [near[at], "added"], []])
                if max(len(near), n) * 0.2 >= edits:
                    copies[len(rows) + 1] = (n, edits)
                rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {row.doc_id for row in fuzzy_lines.remove_repeated_lines(docs).where("n_removed_lines > 0").collect()}
    assert all(key % 2 for key in removed)
    found = Counter(kind for key, kind in copies.items() if key in removed)
    share = {(n, edits): found[n, edits] / total for (n, edits), total in Counter(copies.values()).items()}
    # Three edits in 15 words are as many as a similar line can have. They leave few stretches whole.
    assert share.pop((15, 3)) > 0.85
    assert min(share.values()) > 0.9, share


def test_lines_are_fingerprinted_by_most_words_without_python(spark):
    lines = spark.createDataFrame([(" ".join(words(n, n)),) for n in (4, 5, 63, 64, 65, 300)], "line string")
    found = fuzzy_lines.describe_lines(lines)
    for df in found, fuzzy_lines.shared_keys(found):
        plan = df._jdf.queryExecution().toString()
        assert "InArrow" not in plan and "Python" not in plan
    hashes = lines.select(F.xxhash64("line").alias("id"), F.explode(F.split(F.lower("line"), " ")).alias("word")).select("id", F.xxhash64("word"))
    expected = {}
    for key, value in hashes.collect():
        expected.setdefault(key, []).append(value)
    expected = {key: [2 * sum(value >> bit & 1 for value in values) > len(values) for bit in range(64)] for key, values in expected.items()}
    assert len(expected) == 6
    assert {row.id: [bool(row.simhash >> bit & 1) for bit in range(64)] for row in found.collect()} == {
        key: bits for key, bits in expected.items() if key != lines.select(F.xxhash64("line")).first()[0]}


def test_shared_keys_hold_over_batches(spark):
    keys = spark.createDataFrame([(i, 1, i, [k, k]) for i, k in enumerate([5] * 30 + [6] + [7] * 2 + list(range(10, 40)))],
                                 "id long, length int, simhash long, stretches array<long>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = fuzzy_lines.shared_keys(keys).where("key < 0").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((row.id, row.hub) for row in rows) == [(i, 0) for i in range(30)] + [(31, 31), (32, 31)]


def test_short_lines_with_one_edit_are_removed(spark):
    """One word changed, added or left out, in each place of lines of 8 to 20 words, among lines that share half of their words."""
    rows, expected = [], 0
    for n in range(8, 21):
        for at in range(n):
            line = ["".join(random.Random(f"{n} {at} {i}").choices("abcdefghij", k=6)) for i in range(n)]
            other = ["".join(random.Random(f"other {n} {at} {i}").choices("klmnopqrst", k=6)) for i in range(n)]
            near = [[*line[:at], "change", *line[at + 1 :]], [*line[:at], "added", *line[at:]], [*line[:at], *line[at + 1 :]]][at % 3]
            rows += [" ".join(line), " ".join([*line[: n // 2], *other[n // 2 :]]), " ".join(near)]
            expected += 1
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    removed = {row.doc_id for row in fuzzy_lines.remove_repeated_lines(docs).where("n_removed_lines > 0").collect()}
    assert removed == set(range(2, 3 * expected, 3))


def test_lines_of_few_words_or_without_blanks_are_removed(spark):
    """Made-up lines: exact repeats of any length go, and near copies in a script without blanks."""
    chinese = "".join(chr(0x4E00 + random.Random(12).randrange(5000) + i) for i in range(30))
    texts = [f"Read more\n3 + 4\n---\n\n{chinese}", f"Read more\n3 - 4\n---\n\n{chinese[:15]}\u4e01{chinese[16:]}", "read more!\n\u4e01\u4e02", "\u4e01\u4e02\nnew"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in fuzzy_lines.remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "3 - 4\n", 2: texts[2], 3: "new"}
