"""Packing of tokenized documents into training sequences of balanced attention cost.

The cost of a piece of n tokens is taken as ``linear * n + quadratic * n * n``.
Documents are placed in descending length, each into the sequence of lowest
cost that has token capacity left. A document longer than that capacity is cut
there and its rest goes to the next cheapest sequence, so sequences fill up.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from betaframe.llm.tables import read_table
from betaframe.llm.tokens import encoder, text_groups, tokenizer_path


@dataclass(frozen=True)
class PackingRules:
    """``end_id`` closes each document. ``block_tokens`` bounds what a task holds at once."""

    capacity: int = 4096
    end_id: int = 2
    linear: float = 1.0
    quadratic: float = 1.0 / 4096
    block_tokens: int = 8_000_000


SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_cost double"
)


def sequence_capacities(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then shorter ones of power-of-two length for what remains.

    A sequence whose length is a power of two needs no padding.
    """
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(lengths: list[int], rules: PackingRules) -> tuple[list[tuple[int, int, int, int, int]], list[float]]:
    """Pieces (document, start, length, sequence, offset) and the cost of each sequence."""
    room = sequence_capacities(sum(lengths), rules.capacity)
    size = list(room)
    costs = [0.0] * len(room)
    cheapest = [(0.0, -space, at) for at, space in enumerate(room)]
    heapq.heapify(cheapest)
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda at: (-lengths[at], at)):
        start = 0
        while start < lengths[doc]:
            _, _, at = heapq.heappop(cheapest)
            length = min(room[at], lengths[doc] - start)
            pieces.append((doc, start, length, at, size[at] - room[at]))
            costs[at] += rules.linear * length + rules.quadratic * length * length
            room[at] -= length
            start += length
            if room[at]:
                heapq.heappush(cheapest, (costs[at], -room[at], at))
    return pieces, costs


def pack_documents(docs: DataFrame, tokenizer: str, rules: PackingRules | None = None) -> DataFrame:
    """The pieces of all rows of ``docs`` (doc_id, text) with their places in sequences.

    Each task packs the rows of its partition in blocks, so nothing is
    shuffled; a block leaves no padding. A null or empty text is its end id
    alone. Repeated rows are packed as often as they occur. Sequence ids are
    unique, not consecutive.
    """
    rules = rules or PackingRules()
    end = rules.end_id.to_bytes(4, "little")

    def packed(ids: list, tokens: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces, costs = pack([len(own) // 4 for own in tokens], rules)
        rows = [
            (
                ids[doc],
                start,
                length,
                zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + length)]),
                len(tokens[doc]) // 4,
                first_sequence + sequence,
                offset,
                costs[sequence],
            )
            for doc, start, length, sequence, offset in pieces
        ]
        kinds = [pa.int64()] * 7 + [pa.float64()]
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names), first_sequence + len(costs)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        ids, tokens, held = [], [], 0
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for first, last in text_groups(texts):
                for key, own in zip(keys[first:last], encoder(tokenizer).encode(texts[first:last])):
                    ids.append(key)
                    tokens.append(own + end)
                    held += len(own) // 4 + 1
                if held >= rules.block_tokens:
                    found, sequence = packed(ids, tokens, sequence)
                    yield found
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack_partition, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
