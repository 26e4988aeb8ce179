"""Chat formatting at token level, with a loss mask and reversible escaping.

A conversation becomes ``### role: text</turn>`` turns.  Roles and texts are
encoded on their own, and each control string is one reserved id between them,
so no content can produce a control id.  In the readable form the same strings
may occur in content; there a backslash marks them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import ByteEncoder, byte_encoder

OPEN, NAMED, CLOSE = "### ", ": ", "</turn>\n"

_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before backslashes and whatever could read as a control string."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class FormattedChat(NamedTuple):
    """The readable text, its token ids and, for each id, whether it is learned."""

    text: str
    ids: np.ndarray
    mask: np.ndarray


def reserved_ids(encoder: ByteEncoder) -> tuple[int, int, int]:
    """Ids for the three control strings, right after the vocabulary."""
    first = len(encoder.bytes_of)
    return first, first + 1, first + 2


def format_chat(turns: list[tuple[str | None, str | None]], encoder: ByteEncoder, learned: str = "assistant") -> FormattedChat:
    """Assemble (role, text) turns; missing roles and texts are empty.

    The mask covers the texts of the ``learned`` role and nothing else.
    """
    contents = [escape(part or "") for turn in turns for part in turn]
    encoded = [np.frombuffer(ids, dtype="<u4") for ids in encoder.encode(contents)]
    opening, named, closing = reserved_ids(encoder)
    parts, lengths = [], []
    for role, text in zip(encoded[::2], encoded[1::2]):
        parts += [[opening], role, [named], text, [closing]]
        lengths += [1, len(role), 1, len(text), 1]
    ids = np.concatenate(parts).astype("<u4") if parts else np.zeros(0, dtype="<u4")
    # Each learned text adds one where it starts and takes it away where it ends.
    edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    steps = np.zeros(len(ids) + 1, dtype=np.int64)
    for i, (role, _) in enumerate(turns):
        if role == learned:
            steps[edges[5 * i + 3]] += 1
            steps[edges[5 * i + 4]] -= 1
    written = "".join(f"{OPEN}{r}{NAMED}{t}{CLOSE}" for r, t in zip(contents[::2], contents[1::2]))
    return FormattedChat(written, ids, np.cumsum(steps[:-1]).astype(bool))


def read_chat(ids: np.ndarray, mask: np.ndarray, encoder: ByteEncoder) -> tuple[list[tuple[str, str]], list[str]]:
    """Turns and learned texts, read back from token ids and their mask."""
    opening, named, closing = reserved_ids(encoder)

    def content(a: int, b: int) -> str:
        return unescape("".join(encoder.decode(ids[a:b].tobytes())))

    begins, names, ends = (np.flatnonzero(ids == i).tolist() for i in (opening, named, closing))
    turns = [(content(a + 1, b), content(b + 1, c)) for a, b, c in zip(begins, names, ends)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return turns, [content(a, b) for a, b in edges.reshape(-1, 2).tolist()]


def format_conversations(rows: DataFrame, ranks_path: str) -> DataFrame:
    """One row per conversation: readable text, ids (four bytes each) and mask (one byte per id).

    ``rows`` has conv_id, turn, role and text.  Turns are in ascending order,
    null first; rows that share a turn follow by role and text.  A null text or
    role is empty.  A null conv_id is a conversation like any other.  Other
    columns are ignored.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1)):
                chat = format_chat([(t["role"], t["text"]) for t in turns.as_py()], encoder)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([conv_id.as_py()], pa.int64()),
                        pa.array([chat.text]),
                        pa.array([chat.ids.tobytes()], pa.binary()),
                        pa.array([chat.mask.tobytes()], pa.binary()),
                    ],
                    names=["conv_id", "text", "ids", "mask"],
                )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    turns = rows.groupBy(rows["conv_id"].cast("bigint").alias("conv_id")).agg(ordered.alias("turns"))
    return turns.mapInArrow(assemble, "conv_id bigint, text string, ids binary, mask binary")


def chat_digests(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """Read formatted conversations back and report digests of turns and learned texts."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            rows = []
            for conv_id, text, ids, mask in zip(*(c.to_pylist() for c in batch.columns)):
                turns, learned = read_chat(np.frombuffer(ids, "<u4"), np.frombuffer(mask, bool), encoder)
                spoken = "".join(f"{role}\n{said}\n" for role, said in turns)
                loss = "".join(learned)
                rows.append(
                    (
                        conv_id,
                        len(turns),
                        hashlib.sha256(spoken.encode()).hexdigest(),
                        len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(),
                        len(text),
                    )
                )
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return formatted.select("conv_id", "text", "ids", "mask").mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
