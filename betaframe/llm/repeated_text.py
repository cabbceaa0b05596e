"""Removal of passages that the corpus holds before: every byte string of a given length that starts earlier.

Texts are cut into runs of neighbouring windows that share the same smallest
hash of a short byte sequence. Equal windows have equal content, so they lie in
runs of equal hash, wherever they occur. Dealing the runs by that hash brings
together all that can match:

1. Of runs with the same content, all but the first in the corpus are repeats.
2. Where runs of the same hash differ, their texts may still overlap in part.
   These few texts are fetched, and a run-length index of each group finds the
   windows that repeat (see ``run_index``).

Only hashes and positions travel for all text, the text itself only for the
second case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.llm.run_index import late_windows
from betaframe.llm.tables import read_table
from betaframe.llm.text_arrays import RangeHash, mix, small_batches, text_slices
from betaframe.plans.session import run_folder


@dataclass(frozen=True)
class RepeatRules:
    """``window``: bytes of a repeated string. ``gram``: bytes of the hashed sequences.

    ``flush_bytes`` of text are sorted at once in a task. The number of buckets follows the
    corpus, so that one holds the runs of about ``bucket_bytes`` of text. A group of more than
    ``max_group`` different texts is dealt out by single windows instead.
    """

    window: int = 100
    gram: int = 24
    flush_bytes: int = 8 << 20
    bucket_bytes: int = 16 << 20
    max_group: int = 50_000


RUNS_SCHEMA = "bucket int, known boolean, keys binary, texts binary, docs binary, starts binary, sizes binary"
FOUND_SCHEMA = "doc long, start long, windows int, group long, spread boolean"
FETCHED_SCHEMA = "bucket int, docs binary, starts binary, lengths binary, body binary"
LATE_SCHEMA = "doc long, start long, windows int"


def _window_runs(data: np.ndarray, bounds: np.ndarray, rules: RepeatRules) -> tuple[np.ndarray, ...]:
    """(first window, last window, smallest hash, content hash, may repeat itself) of each run."""
    empty = np.zeros(0, np.int64)
    count = len(data) - rules.window + 1
    if count <= 0:
        return empty, empty, empty.astype(np.uint64), empty.astype(np.uint64), empty.astype(bool)
    hashes = RangeHash(data)
    grams = np.arange(len(data) - rules.gram + 1)
    gram = hashes.of(grams, grams + rules.gram)
    width = rules.window - rules.gram + 1
    least, size = gram, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    inside = np.ones(count + rules.window, dtype=bool)
    for end in bounds[1:]:
        inside[max(0, end - rules.window + 1) : end] = False
    inside = inside[:count]
    change = np.concatenate([[True], least[1:] != least[:-1]])
    first = np.flatnonzero(inside & (change | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & np.concatenate([change[1:] | ~inside[1:], [True]]))
    # Equal windows of a run lie less than a width apart, or the run is long. The smallest sequence then repeats at
    # their distance: it is marked in the first window and in the last one, so less than two widths apart.
    seen = np.zeros(len(gram), dtype=bool)
    seen[:count] = gram[:count] == least
    seen[width - 1 :] |= gram[width - 1 :] == least
    at = np.flatnonzero(seen)
    at = at[np.argsort(gram[at], kind="stable")]
    close = (gram[at[1:]] == gram[at[:-1]]) & (np.diff(at) < 2 * width)
    twice = np.isin(least[first], gram[at[1:][close]]) | (last - first >= width)
    return first, last, least[first], hashes.of(first, last + rules.window), twice


def _distinct_places(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks all but repeated places in sorted ones: rows of equal id and text are one document."""
    return np.concatenate([np.ones(min(1, len(docs)), bool), (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1])])


def _columns(table: pa.Table | pa.RecordBatch, kinds: dict[str, str]) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, k), *(np.frombuffer(v.as_py(), k) for v in table.column(n))]) for n, k in kinds.items()]


RUN_KINDS = {"keys": "<u4", "texts": "<u8", "docs": "<i8", "starts": "<i8", "sizes": "<u4"}


def window_runs(docs: DataFrame, buckets: int, rules: RepeatRules) -> DataFrame:
    """The runs of all texts (doc, variant, text), packed into arrays per bucket.

    Of equal runs in a task only the first is left to be compared; the others
    are known repeats and are dealt out evenly. So a passage that very many
    documents share adds few rows to its bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            least, texts, docs, starts, sizes = (np.concatenate(column) for column in zip(*held))
            order = np.lexsort((starts, docs))
            order = order[_distinct_places(docs[order], starts[order])]
            least, texts, docs, starts, sizes = (column[order] for column in (least, texts, docs, starts, sizes))
            known = np.ones(len(texts), dtype=bool)
            known[np.unique(texts, return_index=True)[1]] = False
            bucket = np.where(known, mix(docs.view(np.uint64) + texts), least) % np.uint64(buckets)
            order = np.lexsort((known, bucket))
            group = (2 * bucket + known)[order]
            bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else []
            rows = []
            for a, b in zip(bounds, [*bounds[1:], len(group)]):
                at = order[a:b]
                keys = (least[at] // np.uint64(buckets)).astype("<u4")
                columns = [column.tobytes() for column in (keys, texts[at], docs[at], starts[at], sizes[at])]
                if group[a] % 2:
                    columns[:2] = [b"", b""]
                rows.append((int(group[a] // 2), bool(group[a] % 2), *columns))
            kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["bucket", "known", "keys", "texts", "docs", "starts", "sizes"],
            )

        for batch in batches:
            ids = batch.column("doc").to_numpy()
            variants = batch.column("variant").to_numpy()
            for first_row, end_row, data, bounds in text_slices(batch.column("text")):
                first, last, least, texts, twice = _window_runs(data, bounds, rules)
                row = np.searchsorted(bounds, first, side="right") - 1
                starts = variants[first_row + row] << 32 | (first - bounds[row])
                held.append([least, texts, ids[first_row + row], starts, ((last - first + 1) * 2 + twice).astype("<u4")])
                size += len(data)
                if size >= rules.flush_bytes:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return docs.mapInArrow(run, RUNS_SCHEMA)


def match_runs(runs: DataFrame, rules: RepeatRules) -> DataFrame:
    """Repeated runs (group is null), and runs whose text must be compared with others of their group."""

    def match(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("known"))
        known_docs, known_starts, known_sizes = _columns(known, {n: RUN_KINDS[n] for n in ("docs", "starts", "sizes")})
        keys, texts, docs, starts, sizes = _columns(table.filter(pc.invert(table.column("known"))), RUN_KINDS)
        order = np.lexsort((starts, docs, texts, keys))
        order = order[_distinct_places(docs[order], starts[order])]
        keys, texts, docs, starts, sizes = (column[order] for column in (keys, texts, docs, starts, sizes))
        new_key = np.ones(len(keys), dtype=bool)
        new_key[1:] = keys[1:] != keys[:-1]
        new_text = new_key.copy()
        new_text[1:] |= texts[1:] != texts[:-1]
        group = np.cumsum(new_key) - 1
        different = np.bincount(group, new_text, minlength=1)[group]
        fetch = new_text & ((different > 1) | (sizes % 2 == 1))
        late = ~new_text
        bucket = table.column("bucket")[0].as_py()
        names = mix(keys[fetch].astype(np.uint64) << np.uint64(32) | np.uint64(bucket)).view(np.int64)
        n_late = len(known_docs) + int(late.sum())
        windows = np.concatenate([known_sizes, sizes[late], sizes[fetch]]) // 2
        return pa.table(
            {
                "doc": np.concatenate([known_docs, docs[late], docs[fetch]]),
                "start": np.concatenate([known_starts, starts[late], starts[fetch]]),
                "windows": windows.astype(np.int32),
                "group": pa.concat_arrays([pa.nulls(n_late, pa.int64()), pa.array(names, pa.int64())]),
                "spread": np.concatenate([np.zeros(n_late, bool), different[fetch] > rules.max_group]),
            }
        )

    return runs.groupBy("bucket").applyInArrow(match, FOUND_SCHEMA)


def fetch_texts(docs: DataFrame, wanted: DataFrame, buckets: int, rules: RepeatRules) -> DataFrame:
    """The texts of the ``wanted`` runs, packed per bucket of their group.

    Long runs are cut into shorter ones of the same group. Runs of an over-large group are cut
    into single windows, which are dealt by their own content.
    """
    longest = rules.window - rules.gram + 1
    runs = wanted.withColumn("variant", F.shiftright("start", 32)).groupBy("doc", "variant")
    runs = runs.agg(F.collect_list(F.struct("start", "windows", "group", "spread")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found: dict[int, list[tuple[int, int, bytes]]] = {}
            pieces = batch.column("runs").flatten().flatten()
            pieces = zip(*(column.to_pylist() for column in pieces))
            counts = batch.column("runs").value_lengths().to_pylist()
            for doc, text, count in zip(batch.column("doc").to_pylist(), batch.column("text"), counts):
                body = text.as_py().encode()
                for start, windows, group, spread in islice(pieces, count):
                    place, step = start & 0xFFFFFFFF, 1 if spread else longest
                    for at in range(0, windows, step):
                        part = body[place + at : place + min(at + step, windows) + rules.window - 1]
                        deal = xxhash.xxh64_intdigest(part) if spread else group
                        found.setdefault(deal % buckets, []).append((doc, start + at, part))
            rows = []
            for bucket, parts in found.items():
                ids, starts, bodies = zip(*parts)
                lengths = np.fromiter(map(len, bodies), "<i4", len(bodies))
                rows.append((bucket, np.array(ids).tobytes(), np.array(starts).tobytes(), lengths.tobytes(), b"".join(bodies)))
            kinds = [pa.int32(), *[pa.binary()] * 4]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["bucket", "docs", "starts", "lengths", "body"],
            )

    return docs.join(runs, ["doc", "variant"]).select("doc", "text", "runs").mapInArrow(run, FETCHED_SCHEMA)


def index_texts(fetched: DataFrame, rules: RepeatRules) -> DataFrame:
    """The windows of fetched texts that occur in an earlier text or earlier in their own."""

    def index(table: pa.Table) -> pa.Table:
        docs, starts, lengths = _columns(table, {"docs": "<i8", "starts": "<i8", "lengths": "<i4"})
        body = b"".join(part.as_py() for part in table.column("body"))
        ends = np.cumsum(lengths.astype(np.int64))
        order = np.lexsort((starts, docs))
        order = order[_distinct_places(docs[order], starts[order])]
        late = late_windows([body[ends[at] - lengths[at] : ends[at]] for at in order], rules.window)
        found = [(docs[at], starts[at] + own) for at, own in zip(order, late) if len(own)]
        doc = np.concatenate([np.zeros(0, np.int64), *(np.full(len(own), doc) for doc, own in found)])
        start = np.concatenate([np.zeros(0, np.int64), *(own for _, own in found)])
        head = np.ones(len(start), dtype=bool)
        head[1:] = (np.diff(start) != 1) | (np.diff(doc) != 0)
        at = np.flatnonzero(head)
        windows = np.diff([*at, len(start)]).astype(np.int32)
        return pa.table({"doc": doc[at], "start": start[at], "windows": windows})

    return fetched.groupBy("bucket").applyInArrow(index, LATE_SCHEMA)


def cut_spans(text: bytes, starts: np.ndarray, windows: np.ndarray, window: int) -> tuple[bytes, int, int]:
    """(kept bytes, removed bytes, removed spans) of a text; spans that touch are one."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + windows + window - 1)[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    first, last = starts[new], ends[np.concatenate([new[1:], [True]])]
    kept = [text[a:b] for a, b in zip([0, *last], [*first, len(text)])]
    return b"".join(kept), int((last - first).sum()), len(first)


def remove_repeats(docs: DataFrame, rules: RepeatRules | None = None) -> DataFrame:
    """``docs`` with the ``text`` that stays, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Removed is every byte covered by a string of ``window`` bytes that also
    starts earlier: in a document of smaller doc_id, or earlier in the same
    one. All strings are judged on the texts as given. Null texts are empty.
    Null ids come first. Rows that are equal in id and text count as one
    document and get the same result; rows that share only the id are ordered
    by a hash of their text. Other columns pass through, but for those of the
    names above. A character cut in part is left out of ``text``; the checksum is
    that of the exact bytes that stay.
    """
    rules = rules or RepeatRules()
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")), size // rules.bucket_bytes)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    variant = F.xxhash64(text).bitwiseAND((1 << 30) - 1)
    plain = docs.select(doc.alias("doc"), variant.alias("variant"), text.alias("text"))

    match_runs(window_runs(plain, buckets, rules).repartition(buckets, "bucket"), rules).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(FOUND_SCHEMA).parquet(f"{folder}/runs")
    # The index sorts text, so it gets more and smaller buckets.
    fetched = fetch_texts(plain, runs.where("group is not null"), 4 * buckets, rules).repartition(buckets, "bucket")
    late = runs.where("group is null").select("doc", "start", "windows").unionByName(index_texts(fetched, rules))
    spans = late.groupBy(F.col("doc").alias("__doc"), F.shiftright("start", 32).alias("__variant")).agg(
        F.collect_list(F.struct((F.col("start").bitwiseAND(0xFFFFFFFF)).alias("start"), "windows")).alias("__spans")
    )

    new = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    passed = [field for field in docs.schema.fields if field.name.lower() not in new]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in passed] + [f"{n} {k}" for n, k in new.items()])
    names = [field.name for field in passed]
    at_text = [name.lower() for name in names].index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for own, spans in zip(batch.column(at_text), batch.column(len(names))):
                body = (own.as_py() or "").encode()
                if spans.is_valid:
                    starts, windows = (column.to_numpy().astype(np.int64) for column in spans.values.flatten())
                    found.append((*cut_spans(body, starts, windows, rules.window), len(body)))
                else:
                    found.append((body, 0, 0, len(body)))
            kept, removed, n_spans, sizes = zip(*found) if found else [[]] * 4
            columns = batch.columns[: len(names)]
            columns[at_text] = pa.array([body.decode("utf-8", "ignore") for body in kept], pa.string())
            columns += [pa.array(values, pa.int64()) for values in (sizes, removed, n_spans)]
            columns.append(pa.array([hashlib.sha256(body).hexdigest() for body in kept], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*names, *new])

    keyed = docs.select(*(F.col(f"`{name}`") for name in names), doc.alias("__doc"), variant.alias("__variant"))
    return keyed.join(spans, ["__doc", "__variant"], "left").select(*names, "__spans").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur before, as checksums."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
