"""Token ids of texts, through the ``tokenizers`` library, one distinct word at a time.

Both kinds of tokenizer used here cut a text into words before they look for
tokens, so a text's ids are its words' ids one after another.  Each word is
therefore encoded once per task process and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow.compute as pc

#: Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Latin letters, and the ASCII characters that always end a run of letters.  The dotted capital I is
#: left out: in lower case it ends in a combining dot, which belongs to what follows.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
ENDS = r"(?=[\t-\r !-&(-/:-@\[-`{-~]|$)"

KNOWN_WORDS = 500_000   # words whose ids a process remembers for good, the first it meets: about 190 MB
RECENT_WORDS = 100_000  # further words that it remembers until others take their place


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class KnownWords(dict):
    """Ids by word; a word that is looked up for the first time is encoded."""

    def __init__(self, encode):
        self.encode, self.recent = encode, lru_cache(RECENT_WORDS)(encode)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            return self.recent(word)
        self[word] = ids = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids with one tokenizer file.

    Texts with strings of the tokenizer's added tokens, which are cut out before
    words are, go through the library whole.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Does a space in front of a word change its ids, or is white space dropped?
        spaced = self._ids(" a") != self._ids("a")
        rest = (f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+" if spaced else r"[^\t-\r ]+")
        self.split = re.compile(f"{' ?' if spaced else ''}[{LETTERS}]+{ENDS}|{rest}").findall
        self.is_one_piece = re.compile(f"{' ?' if spaced else ''}[{LETTERS}]+").fullmatch
        # How the model spells each of these characters.
        self.spelling = {ord(c): "".join(self._pieces(c)) for c in map(chr, range(0x180)) if self.is_one_piece(f"{c}a")}
        self.known = KnownWords(self._encode_word)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder that this process already has for a file, or a new one."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model, piece by piece."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> bytes:
        """A word's ids.  Words of letters are one piece, so the model can take them as they are."""
        if self.is_one_piece(word):
            ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
        else:
            ids = self._ids(word)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        ids_of = self.known.__getitem__
        return [np.array(self._ids(t), "<u4").tobytes() if any(a in t for a in self.added)
                else b"".join(map(ids_of, self.split(t))) for t in texts]


def text_chunks(batches, column: str = "text", most: int = 1_000_000):
    """Slices of Arrow batches with about ``most`` bytes of text each; a longer text stands alone.

    Yields ``(rows, texts)``; null texts come as empty ones.
    """
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            if size and size + n > most:
                rows = batch.slice(start, i - start)
                yield rows, [t or "" for t in rows.column(column).to_pylist()]
                start, size = i, 0
            size += n
        if start < len(batch):
            rows = batch.slice(start)
            yield rows, [t or "" for t in rows.column(column).to_pylist()]
