"""Byte-level BPE as a finite-state transducer, and decoding as a byte stream.

The encoding of a word by merge ranks has two useful properties.  Every prefix
of a valid token sequence is the encoding of its own bytes, and a sequence is
valid exactly if each pair of neighbours is.  So the encoder can read a word
byte by byte, keep only the boundaries at which a longer token may still begin,
and emit the tokens on which all of those agree.  What is left, the last emitted
token and the bytes after it, is a state.  States and their transitions are
worked out when a text first needs them and looked up from then on.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.tokens import SegmentCache, default_vocabulary, space_segments

# Contractions, words, numbers and other signs with the space before them, then
# white space: the split pattern that belongs to the vocabulary's rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MOST_STATES = 200_000
_MOST_PAIRS = 300_000
_LONG_WORD = 256
_OPENING = 6
_NONE = -1
_UNRANKED = 1 << 31
_BITS = 32
_MASK = (1 << _BITS) - 1

DIGEST_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and a number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Transducer:
    """Encodes single words (matches of the split pattern) to token ids.

    A state holds the bytes whose tokens are not settled.  For every boundary in
    them it knows the token that ends there and where that token begins, packed
    into one number, and at which boundaries a later token may begin.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int, int] | None] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states, so that memory stays bounded on endless new words."""
        self.numbers: dict[tuple, int] = {}
        self.next: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.begun: dict[bytes, tuple[int, list[int]]] = {}
        self.rest: list[tuple[int, ...]] = []
        self.detail: list[tuple[bytes, tuple[int, ...], tuple[int, ...]]] = []
        self._state(b"", (_NONE << _BITS,), (0,))

    def _merged(self, data: bytes, least: int = 1) -> list[int]:
        """Merge the adjacent pair of lowest rank until none or ``least`` parts are left; for short inputs."""
        parts, rank = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        while len(parts) > least:
            ranked = [rank(a + b, _UNRANKED) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == _UNRANKED:
                break
            i = ranked.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _last_merge(self, token: int) -> tuple[int, int, int] | None:
        """The two tokens that a token is merged from last, and when: its rank, or -1 for one byte.

        None if its bytes do not merge to it, or not in the order of ranks.
        """
        if token not in self.halves:
            data, found = self.tokens[token], None
            if len(data) == 1:
                found = (token, token, -1)
            elif len(parts := self._merged(data, 2)) == 2:
                before = [self._last_merge(part) for part in parts]
                if all(half is not None and half[2] < token for half in before):
                    found = (*parts, token)
            self.halves[token] = found
        return self.halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side come out of merging their bytes.

        Takes their merges back, the latest first.  Whenever the parts that
        touch could have merged before the merge just taken back, they would
        have.  Of equal merges, the left one comes first.
        """
        a, b = self._last_merge(left), self._last_merge(right)
        if a is None or b is None:
            return self._merged(self.tokens[left] + self.tokens[right]) == [left, right]
        tokens, rank, until = self.tokens, self.ranks.get, _UNRANKED
        while rank(tokens[left] + tokens[right], _UNRANKED) >= until:
            if a[2] > b[2]:
                until, left = a[2], a[1]
                a = self.halves[left]
            elif b[2] >= 0:
                until, right = b[2] + 1, b[0]
                b = self.halves[right]
            else:
                return True
        return False

    def _follows(self, left: int, right: int) -> bool:
        """Whether the two tokens may stand side by side in an encoding."""
        pair = left << _BITS | right
        known = self.pairs.get(pair)
        if known is None:
            if left == _NONE:
                known = self._merged(self.tokens[right]) == [right]
            else:
                known = self._stay_apart(left, right)
            if len(self.pairs) > _MOST_PAIRS:
                self.pairs.clear()
            self.pairs[pair] = known
        return known

    def _state(self, held: bytes, ends: tuple[int, ...], live: tuple[int, ...]) -> int:
        """The number of a state; what it will do depends on the tokens at live boundaries."""
        key = (held, *[ends[b] >> _BITS for b in live])
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.detail)
            self.detail.append((held, ends, live))
            self.rest.append(_path(ends, len(held)))
        return number

    def _ending(self, held: bytes, ends: Sequence[int], begins: Iterable[int]) -> int:
        """The token that ends the held bytes, and where it begins, packed."""
        for begin in begins:
            token = self.ranks.get(held[begin:])
            if token is not None and self._follows(ends[begin] >> _BITS, token):
                return token << _BITS | begin
        raise ValueError("the vocabulary does not cover every byte")

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out where ``byte`` leads and which tokens are settled by it."""
        held, ends, live = self.detail[state]
        held += bytes((byte,))
        ends = (*ends, self._ending(held, ends, live))
        live = (*[b for b in live if held[b:] in self.openings], len(held))
        settled = live[0]
        for boundary in live[1:]:
            while boundary != settled:
                if boundary > settled:
                    boundary = ends[boundary] & _MASK
                else:
                    settled = ends[settled] & _MASK
        out = _path(ends, settled)
        if settled:
            # Boundaries off the live paths get meaningless entries that nothing reads.
            ends = (ends[settled] & ~_MASK, *[e - settled for e in ends[settled + 1 :]])
            live = tuple([b - settled for b in live])
        found = self.next[state << 8 | byte] = (self._state(held[settled:], ends, live), out)
        return found

    def _encode_long(self, word: bytes) -> tuple[int, ...]:
        """The same search without states, for words whose tokens may settle late."""
        ends = [_NONE << _BITS]
        for here in range(1, len(word) + 1):
            first = max(0, here - self.longest)
            found = self._ending(word[first:here], ends[first:], range(here - first))
            ends.append(found + first)
        return _path(ends, len(word))

    def encode(self, word: bytes) -> Sequence[int]:
        """The ids of one word."""
        whole = self.ranks.get(word)
        if whole is not None:
            return (whole,)
        if len(word) > _LONG_WORD:
            return self._encode_long(word)
        if len(self.detail) > _MOST_STATES:
            self.reset()
        opening = word[:_OPENING]
        begun = self.begun.get(opening)
        if begun is None:
            begun = self.begun[opening] = self._read(0, opening, [])
        state, out = self._read(begun[0], word[_OPENING:], [*begun[1]])
        out += self.rest[state]
        return out

    def _read(self, state: int, data: bytes, out: list[int]) -> tuple[int, list[int]]:
        """Where some bytes lead from a state; settled tokens are added to ``out``."""
        known = self.next.get
        for byte in data:
            state, settled = known(state << 8 | byte) or self._step(state, byte)
            if settled:
                out += settled
        return state, out


def _path(ends: Sequence[int], at: int) -> tuple[int, ...]:
    """Tokens from the start of the held bytes to a boundary."""
    path = []
    while at:
        path.append(ends[at] >> _BITS)
        at = ends[at] & _MASK
    path.reverse()
    return tuple(path)


class Utf8Stream:
    """Turns a stream of byte chunks into text; characters may span chunks."""

    def __init__(self):
        self.held = b""

    @staticmethod
    def _missing(tail: bytes) -> int:
        """Run the UTF-8 states over the end of a chunk: bytes held back at the end."""
        need = seen = 0
        for byte in tail:
            if need and 0x80 <= byte < 0xC0:
                need, seen = need - 1, seen + 1
            else:
                need, seen = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0), 1
        return seen if need else 0

    def feed(self, chunk: bytes) -> str:
        data = self.held + chunk
        cut = len(data) - self._missing(data[-3:])
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


class ByteEncoder(SegmentCache):
    """Whole texts to ids and back, by one rank file."""

    # The transducer's states take memory of their own.
    most_segments = 350_000
    lasting_segments = 150_000

    def __init__(self, path: str):
        super().__init__(space_segments)
        ranks = self.ranks = read_ranks(path)
        self.words = regex.compile(SPLIT_PATTERN)
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    @functools.cached_property
    def transducer(self) -> Transducer:
        """Built when something is encoded; decoding does not need it."""
        return Transducer(self.ranks)

    def encode_segments(self, segments: list[str]) -> None:
        """Run the words of each new segment through the transducer."""
        for segment in segments:
            ids: list[int] = []
            for word in self.words.findall(segment):
                ids += self.transducer.encode(word.encode())
            self.stored[segment] = struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes, chunk: int = 4096) -> Iterator[str]:
        """The text in pieces, from pieces of the ids."""
        stream = Utf8Stream()
        bytes_of = self.bytes_of.__getitem__
        for at in range(0, len(ids), 4 * chunk):
            part = np.frombuffer(ids[at : at + 4 * chunk], dtype="<u4").tolist()
            yield stream.feed(b"".join(map(bytes_of, part)))
        yield stream.close()


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each rank file and Python worker."""
    return ByteEncoder(path)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (binary, four bytes each) of every text; none if null or empty.

    One row per input row, repeated and null ids included; other columns are
    left out.
    """

    return _ids_and_texts(docs, id_col, text_col).mapInArrow(
        lambda batches: _encoded(batches, byte_encoder(ranks_path)), "doc_id bigint, ids binary"
    )


def decoded_digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ids as a stream; per row the number of ids and digests of ids and text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _digests(batches, byte_encoder(ranks_path)), DIGEST_SCHEMA
    )


def round_trip_digests(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``decoded_digests`` of ``encode_texts``, without moving the ids out of Python in between."""

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        return _digests(_encoded(batches, encoder), encoder)

    return _ids_and_texts(docs, id_col, text_col).mapInArrow(both, DIGEST_SCHEMA)


def _ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def _encoded(batches: Iterable[pa.RecordBatch], encoder: ByteEncoder) -> Iterator[pa.RecordBatch]:
    """The ids of each text, in small batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            ids = encoder.encode(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _digests(batches: Iterable[pa.RecordBatch], encoder: ByteEncoder) -> Iterator[pa.RecordBatch]:
    """Number and digest of the ids, and digest of the text they decode to."""
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids, text = ids.as_py(), hashlib.sha256()
            for piece in encoder.decode(ids):
                text.update(piece.encode())
            rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), text.hexdigest()))
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )


def corpus_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and report digests of both."""
    path = default_vocabulary("byte_bpe_50k.tiktoken")
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
