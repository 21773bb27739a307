"""Token ids of texts under a vocabulary whose words never span white space.

The vocabulary file is one that `tokenizers` reads: a byte-level BPE over single words,
white space dropped. As ids depend on one white-space-free run of text only, each run and
each word in it is encoded once and then looked up.
"""

from __future__ import annotations

import functools
import os

# Characters of known runs or words that a table may hold before it is emptied.
TABLE_CHARACTERS = 2 << 20

# Texts with these separators, which str.split() drops and the vocabulary keeps, are
# encoded whole.
_KEPT_SEPARATORS = tuple("\x1c\x1d\x1e\x1f")

# The vocabulary's own split of lower-case text into words.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}


class _Table(dict):
    """A dictionary that computes missing entries and never grows past a bound."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.characters = 0

    def __missing__(self, key: str) -> bytes:
        self.characters += len(key)
        if self.characters > TABLE_CHARACTERS:
            self.clear()
            self.characters = len(key)
        value = self[key] = self.compute(key)
        return value


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The text of a special token is that token, so texts that may hold one are encoded whole.
        self.special_starts = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words = regex.compile(_WORDS).findall
        self.known_words = _Table(self._encode_word)
        self.known_runs = _Table(self._encode_run)

    def _encode_word(self, word: str) -> bytes:
        letters = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(letters))

    def _encode_run(self, run: str) -> bytes:
        if max(run) < "ɐ":  # Latin letters: no composing, one lower-case form
            return b"".join(map(self.known_words.__getitem__, self.words(run.lower())))
        return self._encode_whole(run)

    def _encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in _KEPT_SEPARATORS) or any(s in text for s in self.special_starts):
            return self._encode_whole(text)
        return b"".join(map(self.known_runs.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary; `release_memory` drops it when a task ends."""
    return WordEncoder(path)
