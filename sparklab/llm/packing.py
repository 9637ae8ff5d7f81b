"""Packing tokenised texts into training sequences.

Vector bin packing: a sequence is a bin with three limits, on tokens, on
segments and on loss-bearing tokens.  The next piece is the waiting one whose
demand has the largest dot product with the room that is left (Panigrahy et
al., 2011), so long pieces go where much room is and pieces that are heavy in
one limit meet those that are light in it.  Every Spark task packs the texts
it reads; a bounded pool of pieces waits between batches."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL = 1024


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit numbers, from the file
    of a byte-level BPE tokenizer."""

    #: How such a tokenizer cuts a text before it merges bytes.
    PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
    #: The fast encoder gives up on some longer runs of blanks; the tokenizer's own library reads these texts.
    BLANKS = 100_000

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        # The vocabulary writes printable bytes as themselves, the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, token)): number for token, number in content["model"]["vocab"].items()
                 if token not in special}
        self.coding = tiktoken.Encoding("texts", pat_str=self.PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.path, self.slow = path, None

    def ids(self, text: str) -> bytes:
        if len(text) >= self.BLANKS and re.search(rf"\s{{{self.BLANKS}}}", text):
            if self.slow is None:
                from tokenizers import Tokenizer
                self.slow = Tokenizer.from_file(self.path)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.coding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class _Packer:
    """Fills sequences from a pool of pieces ``(row, start, ids, loss)``."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, first_id: int):
        self.room = np.array([tokens, segments, loss_tokens], dtype=np.float64)
        self.limits = (tokens, segments, loss_tokens)
        self.next_id, self.items, self.out = first_id, [], []
        self.need = np.zeros((0, 3))

    def add(self, key, ids: bytes, loss: np.ndarray | None) -> None:
        """Queue a text; parts that fill a sequence alone go out at once."""
        tokens, _, most_loss = self.limits
        n, at = len(ids) // 4, 0
        while n - at >= tokens and (tokens <= most_loss if loss is None else loss[at:at + tokens].sum() <= most_loss):
            self._emit([(key, at, ids[4 * at:4 * (at + tokens)], n)])
            at += tokens
        while at < n:
            end = min(n, at + tokens)
            if loss is None:
                end = min(end, at + most_loss)
            else:
                end = min(end, at + max(1, int(np.searchsorted(np.cumsum(loss[at:end]), most_loss, "right"))))
            self.items.append((key, at, ids[4 * at:4 * end], n, None if loss is None else loss[at:end]))
            at = end

    def _emit(self, pieces) -> None:
        offset = 0
        for key, start, ids, n in pieces:
            self.out.append((key, start, len(ids) // 4, ids, n, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    @staticmethod
    def _demand(item) -> tuple[int, int, int]:
        n = len(item[2]) // 4
        return n, 1, n if item[4] is None else int(item[4].sum())

    def pack(self, keep: int) -> None:
        """Fill sequences until no more than ``keep`` pieces wait."""
        if len(self.items) <= keep:
            return
        need = np.array([self._demand(x) for x in self.items], dtype=np.float64)
        live = np.ones(len(need), dtype=bool)
        while live.sum() > keep:
            left, chosen = self.room.copy(), []
            while True:
                fits = live & (need <= left).all(axis=1)
                if fits.any():
                    i = int(np.where(fits, (need / self.room) @ (left / self.room), -1.0).argmax())
                    key, start, ids, n, _ = self.items[i]
                    chosen.append((key, start, ids, n))
                    left -= need[i]
                    live[i] = False
                    continue
                # Nothing fits whole: the longest piece gives its head.
                if left.min() >= 1 and live.any():
                    i = int(np.where(live, need[:, 0], -1.0).argmax())
                    key, start, ids, n, loss = self.items[i]
                    head = int(left[0])
                    head = min(head, int(left[2]) if loss is None
                               else int(np.searchsorted(np.cumsum(loss), left[2], "right")))
                    if 0 < head < len(ids) // 4:
                        chosen.append((key, start, ids[:4 * head], n))
                        self.items[i] = (key, start + head, ids[4 * head:], n, None if loss is None else loss[head:])
                        need[i] = self._demand(self.items[i])
                break
            total = sum(len(x[2]) // 4 for x in chosen)
            if total < self.limits[0] and not live.any():
                self._tail(chosen)
            else:
                self._emit(chosen)
        self.items = [x for x, on in zip(self.items, live) if on]

    def _tail(self, pieces) -> None:
        """The last, short sequence of a task as sequences whose lengths are
        powers of two, which need no padding."""
        left = sum(len(x[2]) // 4 for x in pieces)
        while left:
            size, part = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                key, start, ids, n = pieces.pop(0)
                if len(ids) // 4 > size:
                    pieces.insert(0, (key, start + size, ids[4 * size:], n))
                    ids = ids[:4 * size]
                part.append((key, start, ids, n))
                size -= len(ids) // 4
            self._emit(part)


_OUT = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_texts(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
               loss_col: str | None = None, max_tokens: int = 1024, max_segments: int = 128,
               max_loss_tokens: int | None = None, end_id: int = 0) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack the pieces.

    ``loss_col``, if given, holds the share of a text's last tokens that bear
    loss (0 to 1; null: none), as the answer after a prompt; without it all
    tokens do.  Returns a row per piece: the id, ``start`` (tokens of its text
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Texts are cut where a sequence ends; each token lies in one piece.  Null
    and empty texts are the end token alone.  Rows that repeat an id are
    packed one by one.  An empty table gives no rows."""
    most_loss = max_tokens if max_loss_tokens is None else max_loss_tokens
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        packer = _Packer(max_tokens, max_segments, most_loss, TaskContext.get().partitionId() << 36)

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.out)) or [()] * 7
            packer.out = []
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=["_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type, held = None, 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, text, share in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
                ids = encoder.ids(text or "") + end
                loss = None
                if loss_col is not None:
                    loss = np.zeros(len(ids) // 4, dtype=np.int64)
                    bearing = round((share.as_py() or 0.0) * len(loss))
                    loss[len(loss) - bearing:] = 1
                packer.add(key, ids, loss)
                held += len(ids)
                if len(packer.items) >= 2 * POOL:
                    packer.pack(POOL)
                if held > 1 << 24:
                    yield ready()
                    held = 0
        if id_type is not None:
            packer.pack(0)
            yield ready()

    share = F.lit(None).cast("double") if loss_col is None else F.col(loss_col).cast("double")
    kind = documents.schema[id_col].dataType.simpleString()
    packed = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), share.alias("_share"))
    return packed.mapInArrow(run, f"_id {kind}, {_OUT}").withColumnRenamed("_id", id_col)
