"""Packing of documents into training sequences of fixed length, with as few sequences as possible.

Only lengths matter for the packing, and a length is a whole number up to the capacity. The corpus is
therefore reduced to a count of pieces for each length, a table that the capacity bounds. Bin completion works on
these counts: around the longest piece left it enumerates the fillings that no other filling dominates, takes
one as often as the counts allow, and goes on; it turns back when the waste so far shows that the branch
cannot beat the best packing known. Best-fit decreasing gives the first such packing. The resulting plan says
how many sequences hold which lengths, and a join hands their places to the pieces.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import chunks
from tidemark.llm.shingles import BYTE, Powers, mixed
from tidemark.llm.storage import checkpoint

CAPACITY = 2048
SEARCH_NODES = 10_000  # after so many fillings the best packing found is used
FILLINGS = 4  # tried at a node, those with the least waste first
SALTS = 64  # parts of the pieces of one length, so that a frequent length is numbered by many tasks
CACHED_WORDS = 3_000_000  # about 40 bytes each
JOINED_WORDS = 200  # encoded as one text
LETTER, SIGN = (np.isin(np.arange(256), list(signs.encode())) for signs in (string.ascii_letters, string.punctuation))
FILLING_STEPS = 1_000

Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing on counts: each piece goes where it leaves the least room."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    rooms: list[int] = []
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            rooms = sorted(room for room, held in open_by_room.items() if held)
            at = bisect_right(rooms, size - 1)
            if at == len(rooms):
                fits = capacity // size
                if left >= fits:
                    open_by_room[capacity - fits * size][(size,) * fits] += left // fits
                if left % fits:
                    open_by_room[capacity - left % fits * size][(size,) * (left % fits)] += 1
                break
            held = open_by_room[rooms[at]]
            pattern, n = next(iter(held.items()))
            each = min(rooms[at] // size, left)
            n = min(n, left // each)
            held[pattern] -= n
            if not held[pattern]:
                del held[pattern]
            open_by_room[rooms[at] - each * size][(*pattern, *[size] * each)] += n
            left -= n * each
    return [(pattern, n) for held in open_by_room.values() for pattern, n in held.items()]


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half the capacity never share a sequence, and waste what the others can't fill."""
    amount, number = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        amount[size], number[size] = size * n, n
    half, best = capacity // 2, -(-int(amount.sum()) // capacity)
    for small in range(half + 1):  # leaving out what is smaller
        alone, middle = number[capacity - small + 1 :].sum(), slice(half + 1, capacity - small + 1)
        rest = amount[small : half + 1].sum() - (number[middle].sum() * capacity - amount[middle].sum())
        best = max(best, int(alone + number[middle].sum() + max(0, -(-rest // capacity))))
    return best


def fillings(counts: dict[int, int], sizes: list[int], room: int, slack: int, steps: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` that waste at most ``slack``, those that waste least first.

    A filling is dominated if a piece that is left out fits into its waste, or in place of its last piece.
    ``sizes`` lists the sizes with a count, in ascending order; ``steps`` bounds the search.
    """
    found: dict[tuple[int, ...], int] = {}

    def fitting(limit: int, taken: tuple[int, ...]) -> int:
        """The place of the largest size up to the limit that is not used up; -1 if there is none."""
        at = bisect_right(sizes, limit) - 1
        while at >= 0 and taken.count(sizes[at]) == counts[sizes[at]]:
            at -= 1
        return at

    def extend(taken: tuple[int, ...], room: int, below: int, more: int) -> bool:
        """Add so many pieces of at most ``below``. True if nothing is wasted, which ends the search."""
        nonlocal steps
        if not room or not more:
            if room <= slack and fitting(room, taken) < 0:
                found[taken] = room
            return not room
        at = fitting(min(room, below), taken)
        while at >= 0 and sizes[at] * more + slack >= room and steps:
            steps -= 1
            if extend((*taken, sizes[at]), room - sizes[at], sizes[at], more - 1):
                return True
            at = -1 if more == 1 else fitting(sizes[at] - 1, taken)
        return False

    greedy, rest = (), room
    while (at := fitting(rest, greedy)) >= 0:
        greedy, rest = (*greedy, sizes[at]), rest - sizes[at]
    if rest <= slack:
        found[greedy] = rest
    for pieces in range(1, 5):
        if not rest or extend((), room, room, pieces):
            break
    return sorted(found, key=lambda taken: (found[taken], len(taken), taken))[:FILLINGS]


def complete_bins(counts: dict[int, int], capacity: int) -> Plan:
    """As few sequences as the search finds: lengths that go together, and how often."""
    total, best = sum(size * n for size, n in counts.items()), best_fit(counts, capacity)
    fewest, least = sum(n for _, n in best), fewest_sequences(counts, capacity)
    left, sizes = dict(counts), sorted(counts)
    taken: Plan = []
    options: list[Iterator[tuple[int, ...]]] = []
    used = wasted = 0

    def change(pattern: tuple[int, ...], times: int) -> None:
        for size, n in Counter(pattern).items():
            if not left[size]:
                insort(sizes, size)
            left[size] -= n * times
            if not left[size]:
                sizes.remove(size)

    for _ in range(SEARCH_NODES):
        if fewest == least:
            break
        slack = (fewest - 1) * capacity - total - wasted
        if not sizes:
            if used < fewest:
                fewest, best = used, list(taken)
            options.append(iter(()))
        elif len(options) == len(taken):
            longest = sizes[-1]
            change((longest,), 1)
            around = fillings(left, sizes, capacity - longest, slack, FILLING_STEPS)
            change((longest,), -1)
            options.append((longest, *filling) for filling in around)
        pattern = next(options[-1], None)
        if pattern is None:
            options.pop()
            if not taken:
                break
            pattern, times = taken.pop()
            change(pattern, -times)
            used, wasted = used - times, wasted - times * (capacity - sum(pattern))
            continue
        times, waste = min(left[size] // n for size, n in Counter(pattern).items()), capacity - sum(pattern)
        if waste:
            times = min(times, slack // waste)
        if times > 0:
            change(pattern, times)
            taken.append((pattern, times))
            used, wasted = used + times, wasted + times * waste
    return best


def pack(df: DataFrame, length: str = "length", capacity: int = CAPACITY, order: tuple[str, ...] = ()) -> DataFrame:
    """Give every row, a piece of ``length`` tokens, a ``sequence_id`` and its ``offset`` in that sequence.

    Offsets follow each other without gaps from 0. Lengths are whole numbers from 1 to ``capacity``; any other,
    or null, raises an error. Repeated rows are packed each; an empty table stays empty. Existing columns called
    ``sequence_id`` or ``offset`` are replaced. ``order`` names columns that tell rows of a length apart.

    The rows are checkpointed, so pass only columns that are needed with the place.
    """
    spark = df.sparkSession
    size = F.col(length).cast("int")
    valid = F.when(size.between(1, capacity), size).otherwise(F.raise_error(F.lit(f"{length} is not in 1..{capacity}")))
    rows = checkpoint(df.drop("sequence_id", "offset").withColumns({
        "_length": valid, "_salt": F.pmod(F.xxhash64(*(order or df.columns)), F.lit(SALTS)).cast("int")}))
    parts = rows.groupBy("_length", "_salt").count().orderBy("_length", "_salt").collect()
    counts: dict[int, int] = defaultdict(int)
    before = []
    for part in parts:
        before.append((part._length, part._salt, counts[part._length]))
        counts[part._length] += part["count"]

    runs, sequence, numbered = [], 0, Counter()
    for pattern, times in complete_bins(dict(counts), capacity):
        start = 0
        for piece in pattern:
            runs.append((piece, numbered[piece], numbered[piece] + times, sequence - numbered[piece], start))
            numbered[piece] += times
            start += piece
        sequence += times

    firsts = spark.createDataFrame(before, "_length int, _salt int, _first long")
    places = spark.createDataFrame(runs, "_length int, _from long, _to long, _shift long, offset long")
    in_part = F.row_number().over(Window.partitionBy("_length", "_salt").orderBy(*(order or [length])))
    return (rows.withColumn("_in_part", in_part).join(F.broadcast(firsts), ["_length", "_salt"])
            .withColumn("_number", F.col("_first") + F.col("_in_part") - 1)
            .join(F.broadcast(places.withColumnRenamed("_length", "_of")),
                  (F.col("_length") == F.col("_of")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to")))
            .withColumn("sequence_id", F.col("_number") + F.col("_shift"))
            .select(*(F.col(f"`{c}`") for c in df.columns if c not in ("sequence_id", "offset")), "sequence_id", "offset"))


class WordIds:
    """Ids of words. Words are encoded apart: this kind of tokeniser drops white space.

    Each word is encoded once and then known by a 64-bit hash, so whole batches are looked up at once. If the tokeniser parts
    letters from punctuation after them, so does this, as most new words are known ones with another sign behind.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their marks are ordinary text here
        vocabulary, mark = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # tokens that are the last of a word
        self.ends[[id for token, id in vocabulary.items() if mark and token.endswith(mark)]] = True
        letter, *signs = self._apart(["a", *string.punctuation])
        self.parts = all(np.array_equal(np.append(letter, sign), both)
                         for sign, both in zip(signs, self._apart([f"a{sign}" for sign in string.punctuation])))
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _apart(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encoded(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word. Words of letters are encoded many at a time, if it can be told from the tokens where each ends."""
        found: list = [None] * len(words)
        letters = [at for at, word in enumerate(words) if word.isalpha()]
        others = [at for at, word in enumerate(words) if not word.isalpha()]
        groups = [letters[at : at + JOINED_WORDS] for at in range(0, len(letters), JOINED_WORDS)]
        for group, joined in zip(groups, self._apart([" ".join(words[at] for at in group) for group in groups])):
            ends = np.flatnonzero(self.ends[joined]) + 1
            if len(ends) != len(group):  # each has one end at least, so some have several
                others += group
                continue
            for at, start, end in zip(group, [0, *ends.tolist()], ends.tolist()):
                found[at] = joined[start:end]
        for at, ids in zip(others, self._apart([words[at] for at in others])):
            found[at] = ids
        return found

    def _starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end."""
        blank = np.ones(len(data) + 2, bool)
        blank[1:-1] = (data == 32) | (data == 10)
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        if not self.parts:
            return edges[::2], edges[1::2]
        sign = np.flatnonzero(SIGN[data[2:]]) + 2
        last, lead = data[sign - 1], data[sign - 2]
        # Letters of two bytes: Latin ones but for two signs and the dotted capital I, whose dot comes apart in lower case.
        latin = (last >= 0x80) & (lead >= 0xC3) & (lead <= 0xC8) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7))) & ~((lead == 0xC4) & (last == 0xB0))
        cuts = sign[LETTER[last] | latin]
        return np.sort(np.concatenate([edges[::2], cuts])), np.sort(np.concatenate([edges[1::2], cuts]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        if len(self.hashes) >= CACHED_WORDS:
            self._forget()
        encoded = [text.encode() for text in texts]
        whole = b"\n".join(encoded)
        data = np.frombuffer(whole, np.uint8)
        starts, ends = self._starts(data)
        base, inverse = Powers.up_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * base[:-1], out=sums[1:])
        hashes, example, word = np.unique(mixed((sums[ends] - sums[starts]) * inverse[starts]), return_index=True, return_inverse=True)

        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            words = [whole[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
            ids = self._encoded(words)
            number = np.array([len(found) for found in ids])
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(number) - number)
            self.number = np.insert(self.number, at[new], number)
            self.hashes, self.ids = np.insert(self.hashes, at[new], hashes[new]), np.concatenate([self.ids, *ids])
            at = np.searchsorted(self.hashes, hashes)

        number = self.number[at][word]
        until = np.concatenate([[0], np.cumsum(number)])
        found = self.ids[np.repeat(self.first[at][word] - until[:-1], number) + np.arange(until[-1])].tobytes()
        borders = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return [found[a:b] for a, b in pairwise((4 * until[np.searchsorted(starts, borders)]).tolist())]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of a tokeniser file, kept by a Python worker between its tasks."""
    return WordIds(path)


def cut_documents(df: DataFrame, tokenizer_path: str, text: str = "text", capacity: int = CAPACITY,
                  end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenise documents, end each with ``end_id``, and cut those beyond the capacity into pieces of that length.

    One row a piece: the document's other columns, then ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers) and, with ``keep_ids``, ``token_ids``. The
    last piece may be shorter. A null text counts as empty: its one piece holds just ``end_id``. Existing columns
    of these names are replaced. The tokeniser must drop white space, and its file be at this path on each machine.
    """
    added = "piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * keep_ids
    names = re.findall(r"(\w+) [a-z]", added)
    others = [c for c in df.columns if c != text and c not in names]
    schema = df.select(*(F.col(f"`{c}`") for c in others)).schema
    for field in df.sparkSession.createDataFrame([], added).schema:
        schema = schema.add(field)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            texts = (document for part in chunks(batch.column(len(others))) for document in words.encode(part))
            for row, document in enumerate(texts):
                encoded = document + end
                for piece, start in enumerate(range(0, len(encoded), 4 * capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    ids.append(encoded[start : start + 4 * capacity])
            columns = [*batch.select(range(len(others))).take(pa.array(rows, pa.int64())).columns, pa.array(pieces, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                       pa.array(map(zlib.crc32, ids), pa.int64())]
            if keep_ids:
                ends = np.cumsum([0, *map(len, ids)]) // 4
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*(F.col(f"`{c}`") for c in others), text).mapInArrow(cut, schema)
