"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one valid last token: the last token of the prefix's own BPE
encoding. A sequence of tokens is the BPE encoding of its bytes exactly when each neighbouring pair is, so
the last token of a prefix is the one token that ends there and forms a valid pair with the last token of
the shorter prefix it leaves. Storing these last tokens makes appends exact: more bytes only add entries,
and a change re-encodes from the first changed byte on.

Text is first cut by the vocabulary's split pattern; pieces are encoded separately. White space that ends a
text can join the next piece, so :func:`extend_encoding` encodes anew from the last piece but one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import add_column, chunks

# How the vocabulary's training split text: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for text without characters beyond U+00FF, which the standard library splits in half the time.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_SPLIT_PATTERN = (rf" ?[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                       rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
CACHED_PIECES = 400_000
CACHED_PAIRS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder(dict):
    """Encodes text; as a dict it maps each known piece to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._reach: dict[bytes, int] = {}  # the longest token with these two last bytes
        for token in ranks:
            self._reach[token[-2:]] = max(len(token), self._reach.get(token[-2:], 1))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._split_latin = re.compile(LATIN_SPLIT_PATTERN).findall

    def split(self, text: str) -> list[str]:
        """The pieces that are encoded separately; together they are the whole text."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._split(text)
        return self._split_latin(text)

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank until none can be joined."""
        parts, none = [data[i : i + 1] for i in range(len(data))], len(self.ranks)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == none:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _valid(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of both tokens' bytes is just these two (or one, if ``left`` is empty)."""
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs.clear()
        valid = self._pairs[left, right] = self._merge(left + right) == ([left, right] if left else [right])
        return valid

    def last_tokens(self, piece: bytes, known: list[bytes] | None = None) -> list[bytes]:
        """The last token of each prefix, the empty one first; ``known`` holds those of its first prefixes."""
        last = known or [b""]
        ranks, reach, pairs = self.ranks, self._reach.get, self._pairs.get
        for end in range(len(last), len(piece) + 1):
            for start in range(max(0, end - reach(piece[max(0, end - 2) : end], 1)), end):
                token = piece[start:end]
                if token in ranks:
                    left = last[start]
                    valid = pairs((left, token))
                    if valid or valid is None and self._valid(left, token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
        return last

    def _ids(self, piece: bytes, last: list[bytes]) -> bytes:
        """A piece's ids, read off its last tokens from the end."""
        end, ids = len(piece), []
        while end:
            ids.append(self.ranks[last[end]])
            end -= len(last[end])
        return np.array(ids[::-1], "<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces in order, so that each starts from the prefix it shares with the one before.

        A piece that is itself a token stays whole, even one that merges would not reach.
        """
        before, last = b"", [b""]
        for piece in sorted(pieces):
            data = piece.encode()
            if data in self.ranks:
                self[piece] = np.array([self.ranks[data]], "<u4").tobytes()
                continue
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            last = self.last_tokens(data, last[: shared + 1])
            self[piece], before = self._ids(data, last), data

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a rank file, kept by a Python worker between its tasks."""
    return PrefixEncoder(read_ranks(path))


def extend_encoding(encoder: PrefixEncoder, text: str, ids: bytes, more: str) -> bytes:
    """The ids of ``text + more``, given those of ``text``; only its last two pieces are encoded anew."""
    tail = encoder.split(text)[-2:]
    old, new = encoder.encode(["".join(tail), "".join(tail) + more])
    return ids[: len(ids) - len(old)] + new


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the BPE ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. ``ranks_path`` is read by the tasks, so each machine must have the
    file there. An existing column named like ``ids`` is replaced; other columns and repeated rows stay as they are.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        encode = encoder(ranks_path).encode
        return pa.array([row for part in chunks(texts) for row in encode(part)], pa.binary())

    return add_column(df, ids, T.BinaryType(), text, encoded)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for; null or no ids give no bytes. Unknown ids raise an error."""

    def decoded(rows: pa.Array) -> pa.Array:
        tokens = token_bytes(ranks_path)
        return pa.array([b"".join([tokens[i] for i in np.frombuffer(row.as_py() or b"", "<u4").tolist()]) for row in rows],
                        pa.binary())

    return add_column(df, data, T.BinaryType(), ids, decoded)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each id of a rank file."""
    return {rank: token for token, rank in read_ranks(path).items()}
