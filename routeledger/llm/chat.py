"""Conversations as training text with a loss mask, assembled column by column.

A turn is ``<|turn|>role``, a line break, its text and ``<|end|>`` with a line break. Inside roles and texts ``<|``
gets a backslash, so no text can open or close a turn, and reading takes it away again. For each Arrow batch the
lengths and offsets of all segments are computed in numpy, and every byte is copied once into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.word_tokens import ragged
from routeledger.llm.words import chunks, text_buffers

HEAD, BREAK, TAIL = (np.frombuffer(x, np.uint8) for x in (b"<|turn|>", b"\n", b"<|end|>\n"))
TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"

FORMATTED_SCHEMA = ("conv_id long, first_turn long, part long, n_turns long, formatted string, "
                    "loss array<struct<start: long, length: long>>")


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), r"<(\\*)\|", r"<\1\\|")


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _assembled(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all turns in one buffer, and where each begins (one more entry than turns)."""
    (role_data, role_at), (text_data, text_at) = text_buffers(roles), text_buffers(texts)
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    sizes = len(HEAD) + role_size + len(BREAK) + text_size + len(TAIL)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(int(begins[-1]), np.uint8)
    role_to = begins[:-1] + len(HEAD)
    text_to = role_to + role_size + len(BREAK)
    for segment, start in ((HEAD, begins[:-1]), (BREAK, role_to + role_size), (TAIL, text_to + text_size)):
        out[start[:, None] + np.arange(len(segment))] = segment
    for data, offsets, start in ((role_data, role_at, role_to), (text_data, text_at, text_to)):
        for first, last in chunks(offsets):
            rows = slice(first, last)
            out[ragged(start[rows], np.diff(offsets[first:last + 1]))] = data[offsets[first]:offsets[last]]
    return out, begins


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Training text of ``conversations`` (conv_id, turn, role, text), with the spans of it that are learned.

    Rows are ordered by turn, null first; rows of one turn by role and text. A conversation is one row unless it
    spans tasks or batches: then it comes in parts, ordered by first_turn and part, whose texts follow each other.
    ``loss`` gives start and length in code points of each assistant text within ``formatted``. A null role or text
    is empty, rows without conv_id form one conversation, and repeated rows are turns of their own. An empty table
    gives an empty result. Other columns are ignored.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in parts:
            if not batch.num_rows:
                continue
            plain_roles = batch.column(2).cast(pa.large_string()).fill_null("")
            roles = pc.replace_substring(pc.replace_substring(_escaped(plain_roles), "\\", "\\\\"), "\n", "\\n")
            texts = _escaped(batch.column(3))
            data, begins = _assembled(roles, texts)
            ids = batch.column(0)
            same = pc.equal(ids.slice(1), ids.slice(0, len(ids) - 1)).fill_null(False).to_numpy(zero_copy_only=False)
            nulls = ids.is_null().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate([[True], ~(same | nulls[1:] & nulls[:-1])]))
            ends = np.append(starts[1:], len(ids))
            # code points before each turn of its part, and of the text within the turn
            role_chars, text_chars = (pc.utf8_length(x).to_numpy(zero_copy_only=False) for x in (roles, texts))
            chars = len(HEAD) + role_chars + len(BREAK) + text_chars + len(TAIL)
            before = np.concatenate([[0], np.cumsum(chars)])
            part_of = np.repeat(np.arange(len(starts)), ends - starts)
            text_start = before[:-1] - before[starts][part_of] + len(HEAD) + role_chars + len(BREAK)
            learned = np.flatnonzero(pc.equal(plain_roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
            spans = pa.StructArray.from_arrays([pa.array(text_start[learned]), pa.array(text_chars[learned])],
                                               names=["start", "length"])
            edges = np.append(begins[starts], begins[-1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(starts)), batch.column(1).take(pa.array(starts)),
                 pa.array(np.arange(number, number + len(starts))), pa.array(ends - starts),
                 pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)),
                 pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(learned, starts), len(learned)), pa.int32()),
                                          spans)],
                names=["conv_id", "first_turn", "part", "n_turns", "formatted", "loss"])
            number += len(starts)

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                F.col("role").cast("string"), F.col("text").cast("string"))
    # a range of both columns can split one very long conversation among tasks
    return (rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(batches, FORMATTED_SCHEMA))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their training text: conv_id, turn count, and sizes and digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` and ``loss_chars`` the
    text under the loss mask, both unescaped, and ``formatted_chars`` counts code points. The parts of a conversation
    pass through one task in order, one at a time.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def closed() -> dict:
            turns, loss, numbers = state
            return {"conv_id": key, "n_turns": numbers[0], "turns_sha256": turns.hexdigest(), "loss_chars": numbers[1],
                    "loss_sha256": loss.hexdigest(), "formatted_chars": numbers[2]}

        for batch in parts:
            done = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != key:
                    if state is not None:
                        done.append(closed())
                    key, state = conv_id, (hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                turns, loss, numbers = state
                for role, content in TURN.findall(text):
                    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
                    turns.update(f"{_unescaped(role)}\n{_unescaped(content)}\n".encode())
                    numbers[0] += 1
                for span in spans:
                    learned = _unescaped(text[span["start"]:span["start"] + span["length"]])
                    loss.update(learned.encode())
                    numbers[1] += len(learned)
                numbers[2] += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "part")
            .select("conv_id", "formatted", "loss")
            .mapInArrow(batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
