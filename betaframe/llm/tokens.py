"""Fast encoding of whole texts with a tokenizer file of the tokenizers library.

Byte-level and word-level BPE never join text across the start of a run of
white space. A text can therefore be cut there, and the pieces, most of which
recur, encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' own split patterns understand it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# Entries held per worker; about 200 MB. A full table starts anew.
MAX_PIECES = 1_000_000

# A word of Latin letters, lower-case outside ASCII, and the marks after it: split between the two and encoded alike
# wherever it stands.
PLAIN = re.compile(r"[A-Za-zß-öø-ÿœ]+([.,;:!?#$%&*|()]*)")
# Characters that Python takes for white space and the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_encoders: dict[str, "PieceEncoder"] = {}


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Ids of texts as unsigned 32-bit integers in the byte order of the machine, which is little-endian."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        # A tokenizer that drops white space can be cut at all of it, which is faster to find.
        self.drops_space = not self.tokenizer.encode("\n ", add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        # Tokens that end a word, or in the other kind those that begin with the space before it.
        self.marks = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.marks[[at for token, at in vocabulary.items() if (token.endswith("</w>") if self.drops_space else token[0] == "Ġ")]] = True

    def _pieces(self, text: str) -> list[str]:
        if not self.drops_space:
            return PIECES.findall(text)
        return text.split(" ") if any(mark in text for mark in SEPARATORS) else text.split()

    def _learn_plain(self, words: tuple[str, ...], parts: tuple[int, ...]) -> None:
        """Encode many plain words as one text, which is faster, and cut its ids at the words' marks.

        ``parts`` is 2 for a word with punctuation after it, else 1.
        """
        text = (" " if self.drops_space else "").join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        marks = np.flatnonzero(self.marks[ids])
        if len(marks) != (sum(parts) if self.drops_space else len(words)):
            return
        cuts = [0, *(marks[np.cumsum(parts) - 1] + 1)] if self.drops_space else [*marks, len(ids)]
        data = ids.tobytes()
        self.known.update((word, data[4 * a : 4 * b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        pieces = [self._pieces(text or "") for text in texts]
        missing = list(set().union(*pieces).difference(self.known))
        if len(self.known) + len(missing) > MAX_PIECES:
            self.known.clear()
            missing = list(set().union(*pieces))
        first = 0 if self.drops_space else 1
        plain = [(piece, 1 + bool(found[1])) for piece in missing if piece[:first] in ("", " ") and (found := PLAIN.fullmatch(piece, first))]
        for at in range(0, len(plain), 10_000):
            self._learn_plain(*zip(*plain[at : at + 10_000]))
        missing = [piece for piece in missing if piece not in self.known]
        for at in range(0, len(missing), 10_000):
            part = missing[at : at + 10_000]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[piece] = array("I", found.ids).tobytes()
        known = self.known.__getitem__
        return [b"".join(map(known, own)) for own in pieces]


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def text_groups(texts: list[str | None], max_chars: int = 2_000_000):
    """Consecutive (first, end) rows of about ``max_chars`` characters, at least one row each."""
    first = size = 0
    for end, text in enumerate(texts):
        if end > first and size + len(text or "") > max_chars:
            yield first, end
            first, size = end, 0
        size += len(text or "")
    if first < len(texts):
        yield first, len(texts)
