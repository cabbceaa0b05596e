"""Near-duplicate documents by 64-bit similarity fingerprints and multi-index hashing.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles, so similar texts differ in few bits. To find all fingerprints within
four bits, each is cut into three segments. If two differ in at most four bits,
then they differ in at most one bit in the first or the second segment, or not
at all in the third. So every fingerprint enumerates the values within one bit
of its first two segments and the value of its third, meets the fingerprints
that have this value, and the complete distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.llm.components import connected_components
from betaframe.llm.tables import read_table
from betaframe.plans.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# (first bit, bits, enumerated radius) of the segments.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))

# Buckets with more pairs than this are linked by a spanning forest instead of pair by pair.
MAX_PAIRS = 256

_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)], dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned integer; zero without words.

    Letters A to Z are lower-cased. A text shorter than a shingle is one
    shingle. A bit is set if it is set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - np.array([len(word) + 1 for word in words]))[: max(1, len(words) - shingle_words + 1)]
    ends = ends[shingle_words - 1 :] - 1 if len(words) >= shingle_words else [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[start:end], HASH_SEED) for start, end in zip(starts.tolist(), list(ends))]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = [np.bincount(octets[:, at], minlength=256) @ _BITS for at in range(8)]
    return int.from_bytes(np.packbits(2 * np.concatenate(counts) > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, bits): a hash of each text and its fingerprint as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            bits = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bits], ["doc_id", "text_key", "bits"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return plain.mapInArrow(run, "doc_id long, text_key long, bits long")


def _forest(nodes: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links (root, member) that join all nodes reachable in steps of ``max_bits``."""
    links = []
    while len(nodes) > 1:
        root, nodes = nodes[0], nodes[1:]
        frontier = nodes[:0]
        reached = np.array([root])
        while len(reached) and len(nodes):
            near = np.zeros(len(nodes), dtype=bool)
            frontier, reached = reached[:64], reached[64:]
            for value in frontier:
                near |= np.bitwise_count(nodes ^ value) <= max_bits
            links.append(np.column_stack([np.full(near.sum(), root), nodes[near]]))
            reached, nodes = np.concatenate([reached, nodes[near]]), nodes[~near]
    return links


def _bucket_links(keys: np.ndarray, values: np.ndarray, own: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within buckets: rows sorted by key, ``own`` marks those that have the bucket's value."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff([*starts, len(keys)])
    owners = np.add.reduceat(own.astype(np.int64), starts)
    large = owners * sizes > MAX_PAIRS
    links = []
    for start, size in zip(starts[large], sizes[large]):
        links += _forest(np.unique(values[start : start + size]), max_bits)
    group = np.repeat(np.arange(len(starts)), sizes)
    left = np.flatnonzero(own & ~large[group])
    for at in range(0, len(left), 20_000):
        part = left[at : at + 20_000]
        count = sizes[group[part]]
        a = np.repeat(part, count)
        b = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[group[part]], count)
        near = (np.bitwise_count(values[a] ^ values[b]) <= max_bits) & (values[a] != values[b])
        links.append(np.column_stack([values[a[near]], values[b[near]]]))
    return np.concatenate([np.zeros((0, 2), np.uint64), *links])


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join every two ``bits`` values of ``distinct`` within ``max_bits``, directly or by others.

    Small buckets give each of their links. A bucket with many near copies
    gives a spanning forest, so its links grow with its size, not its square.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the segments find up to {MAX_BITS} differing bits")
    visits = []
    for at, (first, width, radius) in enumerate(SEGMENTS):
        value = F.shiftrightunsigned("bits", first).bitwiseAND((1 << width) - 1)
        flips = [0] + [1 << bit for bit in range(width)] * radius
        visits += [
            F.struct((value.bitwiseXOR(F.lit(flip)) + (at << 24)).alias("key"), F.lit(flip == 0).alias("own"))
            for flip in flips
        ]
    visitors = distinct.select("bits", F.explode(F.array(*visits)).alias("visit")).select("visit.key", "bits", "visit.own")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]

        def found(part: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if len(part[0]):
                links = _bucket_links(*part, max_bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        for batch in batches:
            key, bits, own = (batch.column(at).to_numpy(zero_copy_only=False) for at in range(3))
            held = [np.concatenate(pair) for pair in zip(held, (key, bits.view(np.uint64), own))]
            if len(held[0]) > 200_000:
                last = int(np.searchsorted(held[0], held[0][-1]))
                yield from found([column[:last] for column in held])
                held = [column[last:] for column in held]
        yield from found(held)

    return visitors.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_key, keeper_key) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits. Texts without words, null ones
    included, have fingerprint zero and are linked like others. Null ids come
    last, so a component id is null only if all its ids are. ``text_key`` is a
    hash of the text, ``keeper_key`` that of the component's first document.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    distinct = marked.groupBy("bits").agg(first.alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "bits")
    placed = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    keepers = placed.groupBy("root").agg(F.min("first").alias("keeper"))
    component = placed.join(keepers, "root").select("bits", "keeper")
    name = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return marked.join(component, "bits").select(
        "doc_id",
        name.alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "text_key",
        F.col("keeper.text_key").alias("keeper_key"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that of the smallest doc_id, with all its columns."""
    found = near_duplicates(docs)
    keepers = found.select(F.col("component_id").alias("__id"), F.col("keeper_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key"))
    kept = keyed.join(keepers, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
