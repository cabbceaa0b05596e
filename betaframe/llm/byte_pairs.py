"""Byte-pair encoding and decoding with forced boundaries.

A merge always yields a token of the vocabulary. Two neighbouring bytes that
stand together inside no token can therefore never end up in one token, and
every such pair marks a certain cut. The fragments between cuts are short and
recur often; each is merged on its own, once, and the results are joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from betaframe.llm.tables import read_table
from betaframe.llm.tokens import MAX_PIECES, PIECES, text_groups, tokenizer_path

# Split pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

_codecs: dict[str, "BytePairCodec"] = {}


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + at): b for at, b in enumerate(others)}


class BytePairCodec:
    """Ids of texts and texts of ids for a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_characters()
        self.ids = {bytes(byte_of[c] for c in token): at for token, at in spec["model"]["vocab"].items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.ranks = {tuple(bytes(byte_of[c] for c in part) for part in pair): at for at, pair in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_at = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.tokens = {at: token for token, at in self.ids.items()}
        self.tokens |= {at: content.encode() for content, at in self.added.items()}
        self.joined = {token[at : at + 2] for token in self.ids for at in range(len(token) - 1)}
        self.fragments: dict[bytes, list[int]] = {}
        self.pieces: dict[str, bytes] = {}

    def _merge(self, fragment: bytes) -> list[int]:
        parts = [fragment[at : at + 1] for at in range(len(fragment))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(parts, parts[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[part] for part in parts]

    def _encode_word(self, word: bytes) -> list[int]:
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in self.joined]
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            fragment = word[start:end]
            if fragment not in self.fragments:
                if len(self.fragments) >= MAX_PIECES:
                    self.fragments.clear()
                self.fragments[fragment] = self._merge(fragment)
            found += self.fragments[fragment]
        return found

    def _encode_piece(self, piece: str) -> bytes:
        found, start = [], 0
        for special in self.added_at.finditer(piece):
            found += [at for word in WORDS.findall(piece[start : special.start()]) for at in self._encode_word(word.encode())]
            found.append(self.added[special.group()])
            start = special.end()
        found += [at for word in WORDS.findall(piece[start:]) for at in self._encode_word(word.encode())]
        return np.array(found, dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of added tokens become their own ids."""
        pieces = PIECES.findall(text)
        missing = set(pieces).difference(self.pieces)
        if len(self.pieces) + len(missing) > MAX_PIECES:
            self.pieces.clear()
            missing = set(pieces)
        for piece in missing:
            self.pieces[piece] = self._encode_piece(piece)
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), dtype="<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def codec(path: str) -> BytePairCodec:
    """The worker's codec for a vocabulary file, built once."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number and checksum of the ids of each row of ``docs`` (doc_id, text), and of the text they decode to.

    A null text is empty and has no ids. Null and repeated ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(vocabulary)
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id")
            for first, last in text_groups(texts):
                counts, ids_sums, text_sums = [], [], []
                for text in texts[first:last]:
                    ids = pairs.encode(text or "").tolist()
                    counts.append(len(ids))
                    ids_sums.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                    text_sums.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
                columns = [keys.slice(first, last - first), pa.array(counts, pa.int64()), pa.array(ids_sums), pa.array(text_sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of every document, and the text they decode to, as checksums."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
