"""Token ids of whole texts, with the ids of frequent words kept at hand.

The tokenizer splits at white space first, so a text's ids are the ids of its
words in turn. A task therefore encodes each word once and looks it up after
that.
"""

from __future__ import annotations

import regex
from tokenizers import Tokenizer

KEPT_WORDS = 400_000
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Byte-level vocabularies write each byte as a printable character.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER = [b for b in range(256) if b not in _PLAIN]
_LETTERS = {**{b: chr(b) for b in _PLAIN}, **{b: chr(256 + i) for i, b in enumerate(_OTHER)}}


# Words on which tokenizers with other rules differ.
_PROBES = ("Word", "don't", "they'LL", "a1b22", "(x)...", "\u00c9t\u00e9,", "stra\u00dfe-7", "==>")


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its token ids, as little-endian 32-bit integers.

    The tokenizer must lower words and cut them into runs of letters, digits and marks;
    a file with other rules is refused. Holds at most twice ``KEPT_WORDS`` words: words not met since the last change
    of generation go first.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenize = self.tokenizer.model.tokenize
        self.older: dict[bytes, bytes] = {}
        for word in _PROBES:
            if self[word.encode()] != _packed(self.tokenizer.encode(word, add_special_tokens=False).ids):
                raise ValueError(f"{tokenizer_file} does not split or lower words as this lookup does")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self._encoded(word)
        self[word] = found
        return found

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode()
        # Below U+0300 the tokenizer's normal form only lowers the case; the rest, and
        # words that may hold a special token, take its whole way.
        if "<|" in text or (not text.isascii() and max(text) >= "\u0300"):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        small = text.lower()
        if not (small.isascii() and small.isalpha()):
            parts = _PARTS.findall(small)
            if parts != [small]:
                # Many words differ only in the marks around them, so their parts are kept too.
                return b"".join([self[part.encode()] for part in parts])
        elif small != text:
            return self[small.encode()]
        if not (small.isascii() and small.isprintable()):
            small = "".join([_LETTERS[b] for b in small.encode()])
        return _packed([token.id for token in self.tokenize(small)])

    def text(self, data: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        return b"".join(map(self.__getitem__, data.split()))


_loaded: dict[str, WordIds] = {}


def word_ids(tokenizer_file: str) -> WordIds:
    """The lookup of this process for a tokenizer file."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordIds(tokenizer_file)
    return _loaded[tokenizer_file]
