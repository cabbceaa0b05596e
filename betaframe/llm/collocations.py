"""Fixed phrases of a corpus, by language, from the counts of all its word sequences.

The counts are those of a suffix tree cut off at the longest phrase, which is
built in parts (vertical partitioning). Every position of a text stands for the
few words that follow. Positions are grouped by their first word; a word too
frequent for the memory of one task is split by the words after it. Each group
is then a subtree of its own: its sorted positions hold every phrase as one run.

Words travel as 64-bit hashes. A word found fewer times than a phrase needs
cannot be part of one, so positions end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from betaframe.llm.tables import read_table
from betaframe.llm.text_arrays import RangeHash, mix, text_slices
from betaframe.plans.session import run_folder

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS_WORD = np.zeros(256, dtype=bool)
BREAKS_PIECE = np.zeros(256, dtype=bool)
BREAKS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
BREAKS_WORD[list(b" \t")] = True
BREAKS_WORD |= BREAKS_PIECE

LONGEST = 4
# Bits that mark frequent words: 16 MB, whatever the vocabulary. A rare word that shares
# a bit with a frequent one is counted in vain and dropped later.
FILTER_BITS = 1 << 27
FILTER_PART = 1 << 17


@dataclass(frozen=True)
class CollocationRules:
    """Phrases of 2 to 4 words with at least ``min_count`` occurrences.

    A phrase goes if a longer one that holds it has ``covered_pct`` percent of
    its occurrences. ``group_positions`` bounds the positions of one subtree,
    36 bytes each.
    """

    min_count: int = 30
    covered_pct: int = 80
    top: int = 2000
    group_positions: int = 300_000


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts: hashes, whether the next word belongs to the same piece, and their bytes."""

    hashes: np.ndarray
    linked: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of lower-cased bytes; ``bounds`` are those of the texts."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~BREAKS_WORD[data]
    opens = inside[:-1] & ~np.concatenate([[False], inside[:-2]]) if len(data) else inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    border = bounds[(bounds > 0) & (bounds < len(data))]
    opens[border] = inside[border]
    closes[border - 1] = inside[border - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.maximum(RangeHash(data).of(starts, ends), np.uint64(1))
    breaks = BREAKS_PIECE[data].astype(np.int32)
    breaks[border - 1] += 1
    passed = np.concatenate([[0], np.cumsum(breaks)])
    linked = np.zeros(len(starts), dtype=bool)
    # A text that ends in a word adds its break at that word's last byte, so counting starts there.
    linked[:-1] = passed[starts[1:]] == passed[ends[:-1] - 1]
    return Words(hashes, linked, starts, ends, data)


def word_texts(words: Words, which: np.ndarray) -> pa.Array:
    """The texts of some words, taken from the bytes in one go."""
    lengths = words.ends - words.starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = words.data[~BREAKS_WORD[words.data]]
    found = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return found.take(pa.array(which)).cast(pa.binary())


def windows(words: Words) -> np.ndarray:
    """The hashes of each word and those after it in its piece: (LONGEST, words), 0 where the piece ends."""
    found = np.zeros((LONGEST, len(words.hashes)), dtype=np.uint64)
    found[0] = words.hashes
    reach = np.ones(len(words.hashes), dtype=bool)
    for step in range(1, LONGEST):
        reach = reach[:-1] & words.linked[step - 1 : -1]
        found[step, : len(reach)] = np.where(reach, words.hashes[step:], 0)
    return found


def chained(columns: np.ndarray, depth: int) -> np.ndarray:
    """One hash for the first ``depth`` words of each column."""
    value = mix(columns[0])
    for step in range(1, depth):
        value = mix(value * np.uint64(3) + columns[step])
    return value


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            own = batch.column("text").filter(pa.array(np.asarray(languages.indices) == code))
            for _, _, data, bounds in text_slices(own):
                words = split_words(data, bounds)
                if len(words.hashes):
                    yield language, words


def count_prefixes(texts: DataFrame, heavy_share: float) -> DataFrame:
    """(lang, depth, prefix, word, n) of each slice: its words, and word pairs and triples frequent enough to burden a group.

    Pairs and triples below ``heavy_share`` of a slice are left out there, so
    their sums may fall short by that share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            found = windows(words)
            for depth in range(1, LONGEST):
                keys = found[0] if depth == 1 else chained(found, depth)[found[depth - 1] > 0]
                if depth == 1:
                    keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                    texts = word_texts(words, first)
                else:
                    keys, n = np.unique(keys, return_counts=True)
                    heavy = n >= max(2, heavy_share * len(words.hashes))
                    keys, n = keys[heavy], n[heavy]
                    texts = pa.nulls(len(keys), pa.binary())
                languages, depths = pa.array([language] * len(keys), pa.string()), pa.array(np.full(len(keys), depth, np.int32))
                columns = [languages, depths, pa.array(keys.view(np.int64)), texts, pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "depth", "prefix", "word", "n"])

    return texts.mapInArrow(count, "lang string, depth int, prefix long, word binary, n long")


def frequent_bits(prefixes: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which every word of ``prefixes`` has its bit."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for batch in batches:
            at = batch.column("prefix").to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)
            np.bitwise_or.at(table, at >> np.uint64(3), (128 >> (at & np.uint64(7))).astype(np.uint8))
        parts = table.reshape(-1, FILTER_PART // 8)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[at].tobytes() for at in used], pa.binary())], ["part", "bits"])

    def union(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(bits, np.uint8) for bits in table.column("bits").to_pylist()]
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.bitwise_or.reduce(parts).tobytes()], pa.binary())})

    parts = prefixes.select("prefix").mapInArrow(mark, "part long, bits binary").groupBy("part").applyInArrow(union, "part long, bits binary")
    table = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


@dataclass(frozen=True)
class Partitioning:
    """How positions are dealt to subtrees; ``heavy`` are the prefixes that need another word, sorted."""

    heavy: np.ndarray
    groups: dict[str, int]
    frequent: np.ndarray

    def is_frequent(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(FILTER_BITS)
        return (self.frequent[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)

    def prefix_words(self, columns: np.ndarray) -> np.ndarray:
        """How many words decide each position's group."""
        depth = np.ones(columns.shape[1], dtype=np.int8)
        open_ = np.ones(columns.shape[1], dtype=bool)
        for words in range(1, LONGEST):
            keys = columns[0] if words == 1 else chained(columns, words)
            open_ = open_ & np.isin(keys, self.heavy)
            depth[open_] = words + 1
        return depth

    def group(self, columns: np.ndarray, language: str) -> np.ndarray:
        depth = self.prefix_words(columns)
        value = np.zeros(columns.shape[1], dtype=np.uint64)
        for words in range(1, LONGEST + 1):
            value = np.where(depth == words, chained(columns, words), value)
        return (value % np.uint64(self.groups[language])).astype(np.int64)


def deal_positions(texts: DataFrame, partitioning: Partitioning) -> DataFrame:
    """(lang, part, n, positions): the distinct windows of each slice of text, packed by group."""
    shared = texts.sparkSession.sparkContext.broadcast(partitioning)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            known = shared.value.is_frequent(words.hashes)
            # Neither a rare word nor what follows it can extend a phrase.
            linked = words.linked.copy()
            linked[:-1] &= known[1:]
            found = windows(Words(words.hashes, linked, words.starts, words.ends, words.data))[:, known]
            _, first, n = np.unique(chained(found, LONGEST), return_index=True, return_counts=True)
            found = found[:, first]
            groups = shared.value.group(found, language)
            order = np.lexsort((found[1], found[0], groups))
            found, n, groups = found[:, order], n[order].astype(np.uint32), groups[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]]) if len(groups) else np.zeros(1, int)
            packed = [found[:, a:b].tobytes() + n[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            columns = [pa.array([language] * len(packed), pa.string()), pa.array(groups[cuts[:-1]]), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "part", "positions"])

    return texts.mapInArrow(deal, "lang string, part long, positions binary")


def subtree_counts(columns: np.ndarray, n: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase of ``depth`` words starts among sorted positions, and its occurrences."""
    complete = np.flatnonzero(columns[depth - 1] > 0)
    own, n = columns[:depth, complete], n[complete]
    if not len(complete):
        return complete, n
    starts = np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(axis=0)]).nonzero()[0]
    return complete[starts], np.add.reduceat(n, starts)


def count_phrases(positions: DataFrame, partitioning: Partitioning, min_count: int) -> DataFrame:
    """(lang, phrase, size, words, n) of all phrases of 1 to 4 words with ``min_count`` occurrences."""
    shared = positions.sparkSession.sparkContext.broadcast(partitioning)
    schema = "lang string, phrase long, size int, words array<long>, n long, whole boolean"

    def count(key: tuple, table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counts = [], []
        for batch in table:
            for packed in batch.column("positions").to_pylist():
                size = len(packed) // (8 * LONGEST + 4)
                parts.append(np.frombuffer(packed, np.uint64, LONGEST * size).reshape(LONGEST, size))
                counts.append(np.frombuffer(packed, np.uint32, size, 8 * LONGEST * size))
        columns, n = np.concatenate(parts, axis=1), np.concatenate(counts).astype(np.int64)
        parts.clear()
        order = np.lexsort(columns[::-1])
        columns, n = columns[:, order], n[order]
        prefix_words = shared.value.prefix_words(columns)
        for size in range(1, LONGEST + 1):
            first, found = subtree_counts(columns, n, size)
            # A phrase shorter than its group's prefix has occurrences in other groups too.
            whole = prefix_words[first] <= size
            kept = (found >= min_count) | ~whole
            first, found, whole = first[kept], found[kept], whole[kept]
            words = pa.array(columns[:size, first].T.ravel().view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * size), words)
            ids = pa.array(chained(columns[:, first], size).view(np.int64))
            languages = pa.array([key[0].as_py()] * len(first), pa.string())
            values = [languages, ids, pa.array(np.full(len(first), size, np.int32)), lists, pa.array(found), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(values, ["lang", "phrase", "size", "words", "n", "whole"])

    found = positions.groupBy("lang", "part").applyInArrow(count, schema)
    path = f"{run_folder(positions.sparkSession, 'collocations')}/phrases"
    found.write.parquet(path)
    found = positions.sparkSession.read.schema(schema).parquet(path)
    split = found.where("not whole").groupBy("lang", "phrase", "size").agg(F.first("words").alias("words"), F.sum("n").alias("n"))
    return found.where("whole").drop("whole").unionByName(split.where(F.col("n") >= min_count))


def score_phrases(phrases: DataFrame, rules: CollocationRules) -> DataFrame:
    """(lang, words, a, l, r, score) of the phrases that stand for themselves.

    A phrase scores by its worst cut into two parts: 2,000,000 times its count
    over the sum of theirs.
    """
    counts = phrases.select("lang", "words", "n")
    longer = phrases.where("size > 2").select("lang", "n", "size", F.col("words").alias("whole"))
    spots = [(size, first) for size in range(2, LONGEST) for first in range(LONGEST + 1 - size)]
    inner = F.array(*[
        F.when(F.col("size") > F.greatest(F.lit(size), F.lit(first + size - 1)), F.slice("whole", first + 1, size)) for size, first in spots
    ])
    covers = longer.select("lang", "n", F.explode(inner).alias("words")).where("words is not null")
    covers = covers.groupBy("lang", "words").agg(F.max("n").alias("cover"))
    candidates = phrases.where("size > 1").select("lang", "words", "size", F.col("n").alias("a")).join(covers, ["lang", "words"], "left")
    candidates = candidates.where(F.col("cover").isNull() | (100 * F.col("cover") < rules.covered_pct * F.col("a"))).drop("cover")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size - k)"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    # Counts may reach 2**63, so the products are decimals; the quotient is at most a million.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "words").agg(F.first("a").alias("a"), worst.alias("cut"))
    return scored.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, rules: CollocationRules | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language in ``docs`` (lang, text).

    ``a``, ``l`` and ``r`` count the phrase and the parts of its worst cut,
    ``n`` all words of the language. A null language is ``und``, a null text
    empty; repeated rows count each time; other columns are ignored. Equal
    scores go by count, then by phrase.
    """
    rules = rules or CollocationRules()
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Half a group's positions, as a share of the corpus if words took two bytes: no heavy prefix is missed.
    folder = run_folder(spark, "collocations")
    count_prefixes(texts, rules.group_positions / max(size, 1)).write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    slices.groupBy("lang", "depth", "prefix").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    totals = prefixes.where("depth = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    groups = {row.lang: 1 + row.n // rules.group_positions for row in totals.collect()}
    heavy = prefixes.where(F.col("n") >= rules.group_positions // 2).select("prefix").toPandas()["prefix"].to_numpy(np.int64)
    words = prefixes.where((F.col("depth") == 1) & (F.col("n") >= rules.min_count))
    partitioning = Partitioning(np.unique(heavy.view(np.uint64)), groups, frequent_bits(words))

    scored = score_phrases(count_phrases(deal_positions(texts, partitioning), partitioning, rules.min_count), rules)
    # Ranks with all ties first, so that only phrases which may be reported need their texts.
    best = F.rank().over(_order("score", "a"))
    scored = scored.withColumn("best", best).where(F.col("best") <= rules.top).drop("best")
    scored = scored.checkpoint()
    spelled = scored.select("lang", "words", F.posexplode("words").alias("at", "prefix"))
    spelling = slices.where("depth = 1").join(spelled.select("lang", "prefix").distinct(), ["lang", "prefix"], "left_semi")
    spelling = spelling.groupBy("lang", "prefix").agg(F.max("word").cast("string").alias("word"))
    spelled = spelled.join(spelling, ["lang", "prefix"])
    spelled = spelled.groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = scored.join(spelled, ["lang", "words"]).withColumn("phrase", F.array_join("spelled.word", " "))
    ranked = named.withColumn("rank", F.row_number().over(_order("score", "a", "phrase"))).where(F.col("rank") <= rules.top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _order(*columns: str) -> WindowSpec:
    return Window.partitionBy("lang").orderBy(*[F.col(c) if c == "phrase" else F.desc(c) for c in columns])


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
