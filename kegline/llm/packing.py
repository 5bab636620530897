"""Pack tokenised documents into training sequences by best fit decreasing.

A document longer than a sequence is first cut into full windows; what is
left of each is packed, longest first, into the open sequence with the least
room that still fits it.  A segment tree over the remaining room finds that
sequence in a few steps.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegline.llm.texts import batches_of, keyed_texts

# How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that one task packs together; beyond it, their best fit gains nothing.
PACKED_TOGETHER = 200_000


class RoomTree:
    """Open sequences by their remaining room, as counts in a segment tree."""

    def __init__(self, room: int):
        self.size = 1 << room.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += change
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the sequence with the least room of at least ``length``."""
        at = length + self.size
        while not self.counts[at]:  # the next subtree to the right that holds any
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at *= 2
            at += not self.counts[at]
        room = at - self.size
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; ``lengths`` must be in decreasing order."""
    tree, n = RoomTree(room), 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        left, k = tree.take(length) or (room, n)
        n += k == n
        sequence[i], offset[i] = k, room - left
        if left > length:
            tree.put(left - length, k)
    return sequence, offset


class TextEncoder:
    """Token ids of texts by the byte-level vocabulary of a tokenizer file.

    The file's own library is exact on every text; a faster encoder of the
    same vocabulary does the work but for texts whose runs of one kind of
    character are too long for its splitting.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        # The file writes each byte as a printable character: itself where it
        # is one, else the next character from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, room: int = 2048, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every piece.

    A document is its token ids and then ``end_id``; an empty or null text is
    ``end_id`` alone.  ``vocabulary`` is the path of a tokenizer
    file that every executor can open.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = T.StructType([texts.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in (
        "start", "length", "ids_crc32", "doc_tokens"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(vocabulary)
        for batch in batches_of(batches):
            row, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(text), end_id).astype("<u4")
                for at in range(0, len(ids), room):
                    piece = ids[at:at + room]
                    row.append(i)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())),
                                              *(pa.array(c, pa.int64()) for c in (start, length, crc, total))], schema.names)

    return texts.mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """``pieces`` with (sequence_id, offset), no sequence longer than ``room``.

    Pieces are spread over tasks by a hash of all their columns and packed
    there in a fixed order, so a repeated task gives the same sequences.
    Each task closes its sequences after ``PACKED_TOGETHER`` pieces, which
    bounds its memory.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40

        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal first
            table = pa.Table.from_batches(held)
            lengths = table["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            sequence, offset = best_fit(lengths[order], room)
            table = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += int(sequence.max()) + 1
            return table.combine_chunks().to_batches()[0]

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= PACKED_TOGETHER:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    keys = [F.xxhash64(*pieces.columns), *pieces.columns]
    return pieces.repartition(keys[0]).sortWithinPartitions(*keys).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, room: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence; see ``cut_documents``."""
    return pack_pieces(cut_documents(docs, vocabulary, end_id, room, id_col, text_col), room)
