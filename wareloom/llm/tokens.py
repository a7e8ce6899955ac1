"""Byte-level BPE token ids of whole texts, fast enough for a full corpus.

The vocabulary file and its merges are applied by the ``tokenizers`` library.
The same words return all the time, so each Python worker remembers the ids of
words it has seen and asks the library only for new ones.  Words are cut where
the byte-level split can never join two of them: before a single space or line
feed that stands between two visible characters.  A text with any other white
space is handed to the library whole.
"""

from __future__ import annotations

import os
from array import array
from itertools import islice
from string import punctuation

import numpy as np
import regex
from tokenizers import Tokenizer

# The byte-level BPE split pattern.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_DOCUMENT = 0


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[int, int]:
    """Byte value to the character that stands for it in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``remembered`` bounds the words kept; beyond it the older half is forgotten.
    """

    def __init__(self, path: str, remembered: int = 350_000):
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.model._resize_cache(0)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.bytes_shown = _printable_bytes()
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; a null or empty text has none."""
        if not text:
            return b""
        first, *words = text.replace("\n", " \n").split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            for at, found in enumerate(ids):
                if found is None:
                    ids[at] = found = self.known.get(words[at]) or self._learn(words[at])
                    if found is None:
                        return self._encode_by_library(text)
        start = self._encode_pieces(first) if first else b""
        return self._encode_by_library(text) if start is None else start + b"".join(ids)

    def _learn(self, word: str) -> bytes | None:
        """Ids of a word after a space, or after its own line feed.

        None if it is empty or holds more white space.
        """
        letters = word.rstrip(punctuation)
        if letters != word and letters.isalpha():
            end = word[len(letters) :]
            found = (self.known.get(letters) or self._learn(letters)) + self._merge(end)
        elif letters.isalpha() and letters.isascii():
            found = self._merge("\u0120" + letters)
        else:
            found = self._encode_pieces(word if word[:1] == "\n" else " " + word)
            if found is None:
                return None
        if len(self.known) >= self.remembered:
            for old in list(islice(self.known, self.remembered // 2)):
                del self.known[old]
        self.known[word] = found
        return found

    def _encode_pieces(self, piece: str) -> bytes | None:
        """Ids of one word with the white space before it, None if it has more."""
        visible = piece[1:] if piece[0] in " \n" else piece
        if visible.split() != [visible]:
            return None
        if "<|" in piece or max(piece) > "\u024f":
            return self._encode_by_library(piece)
        shown = (part.encode().decode("latin-1").translate(self.bytes_shown) for part in self.split(piece))
        return b"".join(map(self._merge, shown))

    def _merge(self, shown: str) -> bytes:
        """Ids that the vocabulary's merges give for one part of the split."""
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _encode_by_library(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


_workers: dict[str, WordTokenizer] = {}


def worker_tokenizer(path: str) -> WordTokenizer:
    """This Python worker's tokenizer for the vocabulary file ``path``."""
    if path not in _workers:
        _workers[path] = WordTokenizer(path)
    return _workers[path]
