"""Token files: ids ranked by frequency, in a byte-aligned code with separate control bytes.

A file is a Parquet file of blocks. Each block numbers its ids by descending
frequency and stores these ranks in one to four bytes. The number of bytes of
four consecutive ranks stands in one control byte, two bits each, so data and
control form two streams that numpy decodes with table lookups. A block holds
its own table of ids and can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betaframe.llm.tables import read_table
from betaframe.llm.tokens import encoder, text_groups, tokenizer_path
from betaframe.plans.session import run_folder

BLOCK_TOKENS = 2_000_000

BLOCK_SCHEMA = (
    "part long, start_in_part long, doc_ids array<long>, lengths array<long>, ids binary, control binary, data binary"
)

# Byte counts (1 to 4) of the four ranks that a control byte describes.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def encode_block(tokens: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(table of ids by rank, control bytes, data bytes) of an array of ids."""
    counts = np.bincount(tokens)
    ids = np.flatnonzero(counts)
    order = np.lexsort((ids, -counts[ids]))
    rank_of = np.zeros(len(counts), dtype="<u4")
    rank_of[ids[order]] = np.arange(len(ids))
    ranks = rank_of[tokens]
    more = (ranks >= 1 << 8).view(np.uint8) + (ranks >= 1 << 16).view(np.uint8) + (ranks >= 1 << 24).view(np.uint8)
    quads = np.zeros((-(-len(ranks) // 4), 4), dtype=np.uint8)
    quads.ravel()[: len(ranks)] = more
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= more[:, None]
    return ids[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_block(ids: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    size = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    used = np.arange(4, dtype=np.uint8) < size[:, None]
    ranks = np.zeros((count, 4), dtype=np.uint8)
    ranks[used] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids, "<u4")[ranks.view("<u4").ravel()]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order to ``path``.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Null ids come first, rows of equal id in order of their text.
    """
    end = end_id.to_bytes(4, "little")

    def block(part: int, start: int, keys: list, tokens: list[bytes]) -> pa.RecordBatch:
        ids, control, data = encode_block(np.frombuffer(b"".join(tokens), "<u4"))
        row = {
            "part": part,
            "start_in_part": start,
            "doc_ids": keys,
            "lengths": [len(own) // 4 for own in tokens],
            "ids": ids,
            "control": control,
            "data": data,
        }
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        keys, tokens, held = [], [], 0
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for first, last in text_groups(texts):
                keys += ids[first:last]
                found = [own + end for own in encoder(tokenizer).encode(texts[first:last])]
                tokens += found
                held += sum(map(len, found)) // 4
                if held >= BLOCK_TOKENS:
                    yield block(part, start, keys, tokens)
                    start, keys, tokens, held = start + held, [], [], 0
        if keys:
            yield block(part, start, keys, tokens)

    ordered = (
        docs.selectExpr("cast(doc_id as long) doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode_partition, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: its place in the whole, its length and the checksum of its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                lengths = np.array(row["lengths"].as_py(), dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                streams = [row[name].as_py() for name in ("ids", "control", "data")]
                ids = memoryview(decode_block(*streams, int(bounds[-1])).tobytes())
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [
                    pa.array([row["part"].as_py()] * len(lengths), pa.int64()),
                    row["doc_ids"].values,
                    pa.array(bounds[:-1] + row["start_in_part"].as_py()),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file: tokens in the files before it.
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(lengths).alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    found = blocks.mapInArrow(decode, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files under the checkpoint folder and read them back."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_folder(spark, "token-files")
    write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
