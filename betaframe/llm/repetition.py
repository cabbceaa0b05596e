"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Word windows of several lengths are hashed with a rolling hash over numpy
arrays. A window equal to an earlier one of its text marks the characters of
its words as covered; a line equal to an earlier one marks its own. A text is
rejected when the covered share exceeds the limit for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from betaframe.llm.tables import read_table
from betaframe.llm.text_arrays import RangeHash, mix, per_text, text_slices, word_bounds


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a text that is kept.

    ``max_line_share`` and ``max_phrase_share`` are the largest shares of a
    text's word characters that repeated lines, and repeated phrases of any one
    of the ``phrase_lengths`` (in words), may cover. A short text with one line
    at its head and again at its foot stays below them.
    """

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    max_line_share: float = 0.2
    phrase_lengths: tuple[int, ...] = (4, 6, 8, 10)
    max_phrase_share: float = 0.2


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, line_share double, phrase_share double"
)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _phrase_cover(
    words: np.ndarray, last_word: np.ndarray, salt: np.ndarray, length: int, first_too: bool
) -> np.ndarray:
    """Words in a phrase of ``length`` words found twice or more in its text, or found before in it."""
    covered = np.zeros(len(words) + 1, dtype=np.int32)
    count = len(words) - length + 1
    if count <= 0:
        return covered[:-1] > 0
    keys = salt[:count].copy()
    for offset in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
    starts = np.flatnonzero(np.arange(count) + length <= last_word[:count])
    keys = mix(keys[starts])
    repeated = _repeated(keys)
    starts, keys = starts[repeated], keys[repeated]
    if not first_too:
        starts = np.delete(starts, np.unique(keys, return_index=True)[1])
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    return np.cumsum(covered[:-1]) > 0


def _measure(data: np.ndarray, bounds: np.ndarray, rules: RepetitionRules) -> dict[str, np.ndarray]:
    n_texts = len(bounds) - 1
    starts, ends = word_bounds(data, bounds)
    hashes = RangeHash(data)
    words = hashes.of(starts, ends)
    word_at = np.searchsorted(starts, bounds)
    n_words = np.diff(word_at)
    salt = mix(np.repeat(np.arange(1, n_texts + 1, dtype=np.uint64), n_words))
    last_word = np.repeat(word_at[1:], n_words)

    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_length = character[ends] - character[starts]
    word_chars = per_text(word_length, word_at)
    windows = _phrase_cover(words, last_word, salt, rules.window, first_too=True)

    # Lines end at a line feed or at the end of their text; those without a word do not count.
    feeds = np.flatnonzero(data == 10)
    line_ends = np.sort(np.concatenate([feeds, bounds[1:]]))
    line_starts = np.sort(np.concatenate([feeds + 1, bounds[:-1]]))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = np.searchsorted(bounds, line_starts, side="right") - 1
    keys = mix(hashes.of(line_starts, line_ends) + mix(line_text.astype(np.uint64) + np.uint64(1)))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    line_words = np.searchsorted(starts, line_ends[later]), np.searchsorted(starts, line_starts[later])
    word_total = np.concatenate([[0], np.cumsum(word_length)])
    line_chars = np.bincount(line_text[later], word_total[line_words[0]] - word_total[line_words[1]], n_texts)

    size = np.maximum(word_chars, 1)
    repeat_words = per_text(windows, word_at)
    phrase_share = np.zeros(n_texts)
    for length in rules.phrase_lengths:
        again = _phrase_cover(words, last_word, salt, length, first_too=False)
        phrase_share = np.maximum(phrase_share, per_text(word_length * again, word_at) / size)
    failed = (n_words < rules.min_words) | (100 * repeat_words > rules.max_window_percent * n_words)
    kept = ~failed & (line_chars / size <= rules.max_line_share) & (phrase_share <= rules.max_phrase_share)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": per_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_text[later], minlength=n_texts),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "kept": kept,
        "line_share": line_chars / size,
        "phrase_share": phrase_share,
    }


def repetition_quality(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its counts, shares and verdict.

    A null or empty text has no words and fails the word count. Null and
    repeated ids are kept as they are; other columns are ignored.
    """
    rules = rules or RepetitionRules()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column("text")):
                found = _measure(data, bounds, rules)
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(measure, SCHEMA)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_quality(read_table(spark, tables_dir, "documents"))
