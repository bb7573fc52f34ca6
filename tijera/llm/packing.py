"""Pack tokenized documents into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments, and tokens that bear loss (in instruction data the prompt's
bear none). Sequences are filled one by one: of the waiting pieces that fit under all limits, the one whose needs
point most in the direction of the room left, by dot product, goes in. When no whole piece fits, one is cut.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijera.llm import text as tx
from tijera.llm import tokens

# Tokens in a full sequence, and how many separate pieces may share one.
SEQUENCE_TOKENS = 4096
SEQUENCE_SEGMENTS = 256
# Sequences' worth of pieces that wait inside a task while one is chosen.
WAITING_SEQUENCES = 64

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class Packer:
    """Fills sequences from a stream of documents; a piece is (document, start, tokens, loss-bearing tokens)."""

    def __init__(self, limits: tuple[int, int, int]):
        self.limits = np.array(limits)
        self.pieces: list[tuple] = []
        self.needs = np.zeros((0, 3), np.int64)
        self.new: list[tuple] = []
        self.waiting = 0

    @staticmethod
    def loss(doc: tuple, start: int, length: int) -> int:
        return max(0, start + length - max(start, doc[2]))

    def add(self, doc: tuple) -> None:
        """Take a document, given as (key, ids, tokens at its start that bear no loss), in pieces of a sequence at most."""
        for start in range(0, len(doc[1]), int(self.limits[0])):
            length = min(int(self.limits[0]), len(doc[1]) - start)
            self.new.append((doc, start, length))
        self.waiting += len(doc[1])

    def _gather(self) -> None:
        if self.new:
            needs = [(length, 1, self.loss(doc, start, length)) for doc, start, length in self.new]
            self.needs = np.concatenate([self.needs, np.array(needs)])
            self.pieces += self.new
            self.new = []

    def fill(self, room: int | None = None) -> list[tuple]:
        """One sequence of `room` tokens at most, as (document, start, length) pieces."""
        self._gather()
        left = self.limits.copy()
        left[0] = room or left[0]
        gone, sequence = np.zeros(len(self.pieces), bool), []
        while left.min() >= 0 and left[0] and left[1] and not gone.all():
            fits = (self.needs <= left).all(1) & ~gone
            towards = (self.needs / self.limits) @ (left / self.limits)
            if fits.any():
                best = int(np.where(fits, towards, -1).argmax())
                gone[best] = True
                sequence.append(self.pieces[best])
                left -= self.needs[best]
                continue
            best = int(np.where(gone, -1, towards).argmax())
            doc, start, length = self.pieces[best]
            head = min(length, int(left[0]), max(0, doc[2] - start) + int(left[2]))  # the cut keeps to the limit on loss
            if head <= 0:
                break
            sequence.append((doc, start, head))
            left -= (head, 1, self.loss(doc, start, head))
            self.pieces[best] = (doc, start + head, length - head)
            self.needs[best] = (length - head, 1, self.loss(doc, start + head, length - head))
            gone[best] = length == head
        self.pieces = [p for p, g in zip(self.pieces, gone) if not g]
        self.needs = self.needs[~gone]
        self.waiting -= sum(p[2] for p in sequence)
        return sequence


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", prompt: str | None = None, keep: list[str] | None = None,
    max_tokens: int = SEQUENCE_TOKENS, max_segments: int = SEQUENCE_SEGMENTS, max_loss: int | None = None, with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, end each with `end_id`, and place them in sequences; returns one row per piece.

    `prompt` names a column whose tokens go before the text's and bear no loss. A null text or prompt is empty.
    Every task packs its own documents, so nothing is shuffled. What is left at its end goes into sequences whose
    lengths are powers of two. A piece's `ids` are its tokens and `ids_crc32` is their checksum. Of the columns to
    `keep` (default: all), one named like a new column is replaced.
    """
    keep = docs.columns if keep is None else keep
    limits = (max_tokens, max_segments, max_tokens if max_loss is None else max_loss)
    if min(limits) < 1:
        raise ValueError("every limit of a sequence must be positive")
    new = [f.name for f in T.StructType.fromDDL(PIECE)] + ["ids_crc32"]
    held = [c for c in keep if c not in new]
    rows = docs.select(
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(held)], F.lit(0).alias("_")).alias("row"),
        docs[text].cast("string").alias("text"), (docs[prompt] if prompt else F.lit(None)).cast("string").alias("prompt"),
    )
    out = T.StructType([rows.schema["row"], *T.StructType.fromDDL(PIECE + ", ids_crc32 long")])

    def run(batches):
        encoder, packer = tokens.encoder(tokenizer), Packer(limits)
        sequence_id = TaskContext.get().partitionId() << 33
        ready: list[tuple] = []

        def take(room=None):
            nonlocal sequence_id
            offset = 0
            for doc, start, length in packer.fill(room):
                ready.append((doc, start, length, sequence_id, offset))
                offset += length
            sequence_id += 1

        def made():
            ids = [doc[1][start : start + length].astype("<u4") for doc, start, length, _, _ in ready]
            whole = np.concatenate(ids).view(np.int32) if with_ids else np.zeros(0, np.int32)
            sizes = np.array([len(x) if with_ids else 0 for x in ids])
            columns = [[r[1] for r in ready], [r[2] for r in ready], [len(r[0][1]) for r in ready], [r[3] for r in ready], [r[4] for r in ready]]
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([r[0][0] for r in ready]), *[pa.array(c, pa.int64()) for c in columns],
                    tx.list_of(pa.array(whole), sizes), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                ],
                ["row", *new],
            )
            ready.clear()
            return batch

        for batch in batches:
            for begin, end in tx.blocks(batch.column(1), tokens.BLOCK_BYTES):
                part = batch.slice(begin, end - begin)
                ids, sizes = encoder.encode(part.column(1))
                first, lead = encoder.encode(part.column(2)) if prompt else (ids[:0], np.zeros(len(part), np.int64))
                at, lead_at = np.cumsum(sizes) - sizes, np.cumsum(lead) - lead
                for i in range(len(part)):
                    own = np.concatenate([first[lead_at[i] : lead_at[i] + lead[i]], ids[at[i] : at[i] + sizes[i]], [end_id]]).astype(np.uint32)
                    packer.add((part.column(0).slice(i, 1), own, int(lead[i])))
                    while packer.waiting >= WAITING_SEQUENCES * max_tokens:
                        take()
                if ready:
                    yield made()
        while packer.waiting:
            take(min(max_tokens, 1 << (packer.waiting.bit_length() - 1)))
        if ready:
            yield made()

    packed = rows.mapInArrow(run, out)
    return packed.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(held)], *new)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; returns where each piece lies, with a checksum of its ids."""
    docs = tx.read_documents(spark, root)
    packed = pack(docs, tokenizer or tokens.tokenizer_path("word_bpe_49k.json"), end_id, keep=["doc_id"], with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
