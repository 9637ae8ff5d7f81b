"""Chat formatting with loss masks aligned to tokens.

A conversation is rendered as ``<|turn|>role<|says|>text<|end|>`` for each
turn and encoded once, with the character offsets of its tokens.  The three
marks are special tokens, so no token crosses the border of a text; a binary
search of the token spans in the sorted text spans gives the mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
_MARK = re.compile(r"<(\\*)\|(turn|says|end|endoftext)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(turn|says|end|endoftext)\|>")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
#: A conversation of more characters is encoded in parts that end with a turn.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Give each mark inside a text one backslash more."""
    return _MARK.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given by their character spans, meet one of the sorted
    ``spans`` of loss-bearing text."""
    if not len(spans):
        return np.zeros(len(starts), dtype=bool)
    at = np.searchsorted(spans[:, 1], starts, "right")
    inside = at < len(spans)
    return inside & (ends > spans[np.minimum(at, len(spans) - 1), 0])


def format_chats(conversations: DataFrame, tokenizer_path: str, loss_roles: tuple[str, ...] = ("assistant",),
                 id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Render and encode every conversation, turns in order.

    Returns the id, ``part`` (0, 1, ... in a very long conversation),
    ``formatted``, and for its tokens ``ids`` and ``ends`` (little-endian
    unsigned 32-bit ids and end offsets in characters) and ``loss`` (a byte
    each: 1 in the text of a loss-bearing role).  Parts of a conversation
    follow one another within a partition.

    A null role or text is empty; rows with a null id are one conversation.
    Turns with the same number are ordered by role and text.  An empty table
    gives no rows."""
    kind = conversations.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, SAYS, END)])
        id_type, now, part, pieces, spans, size = None, None, 0, [], [], 0
        rows: list[tuple] = []

        def finish() -> None:
            if pieces:
                text = "".join(pieces)
                code = tokenizer.encode(text, add_special_tokens=False)
                at = np.array(code.offsets, dtype=np.int64).reshape(-1, 2)
                mask = loss_mask(at[:, 0], at[:, 1], np.array(spans, dtype=np.int64).reshape(-1, 2))
                rows.append((now, part, text, np.array(code.ids, "<u4").tobytes(), at[:, 1].astype("<u4").tobytes(),
                             mask.tobytes()))

        def ready() -> pa.RecordBatch:
            kinds = [id_type, pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 6
            rows.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=["_id", "part", "formatted", "ids", "ends", "loss"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if pieces and (key != now or size > PART_CHARS):
                    finish()
                    part = part + 1 if key == now else 0
                    pieces, spans, size = [], [], 0
                    if sum(len(r[2]) for r in rows[-1:]) > PART_CHARS // 4 or len(rows) >= 1000:
                        yield ready()
                now, head, said = key, f"{TURN}{escape(role or '')}{SAYS}", escape(text or "")
                if role in loss_roles and said:
                    spans.append((size + len(head), size + len(head) + len(said)))
                pieces += [head, said, END]
                size += len(head) + len(said) + len(END)
        finish()
        if id_type is not None:
            yield ready()

    rows = conversations.select(F.col(id_col).alias("_id"), F.col(role_col).alias("_role"), F.col(text_col).alias("_text"),
                                F.col(turn_col).alias("_turn"))
    ordered = rows.repartition("_id").sortWithinPartitions("_id", "_turn", "_role", "_text").drop("_turn")
    return ordered.mapInArrow(
        run, f"_id {kind}, part int, formatted string, ids binary, ends binary, loss binary").withColumnRenamed("_id", id_col)


def loss_texts(formatted: str, ends: bytes, loss: bytes) -> list[str]:
    """The texts under a mask, unescaped."""
    mask = np.frombuffer(loss, dtype=bool)
    edge = np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))
    stop = np.concatenate([[0], np.frombuffer(ends, "<u4")])
    return [unescape(formatted[stop[a]:stop[b]])
            for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def chat_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: the number of turns, SHA-256 over
    role, newline, text, newline of each turn, and length and SHA-256 of the
    text under the loss mask.  Takes the rows as ``format_chats`` orders them;
    only hash states are held."""
    kind = formatted.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, state, rows = None, None, []

        def finish() -> None:
            if state:
                rows.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def ready() -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            out = pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                                  names=["_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            rows.clear()
            return out

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, part, text, ends, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    finish()
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURNS.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for said in loss_texts(text, ends, loss):
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            yield ready()
        finish()
        if id_type is not None:
            yield ready()

    return (formatted.select(F.col(id_col).alias("_id"), "part", "formatted", "ends", "loss")
            .mapInArrow(run, f"_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                             "formatted_chars bigint").withColumnRenamed("_id", id_col))
