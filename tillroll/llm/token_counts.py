"""Token counts of texts, for budgets and sampling weights, without keeping any token.

Texts are cut where no token can cross: before a space that a word follows. The distinct
pieces of about a megabyte of texts are then encoded in one call of the tokenizer, only
their lengths are kept, and each text adds up the lengths of its pieces. A piece too long
for one call, such as a page of text without spaces, is cut further at the ends of words
and numbers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at once, and of pieces encoded in one call.
BATCH_BYTES = 1 << 20
# Characters from which on a piece is cut further.
LONG_PIECE = 1 << 16
# Characters of known pieces that a task keeps before it starts afresh.
KNOWN_CHARACTERS = 8 << 20

_WORD_START = re.compile(r" (?=\S)")
_INNER_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[^\w\s])")


class TokenCounter:
    """Counts tokens as the vocabulary file's tokenizer does, special tokens included."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        settings = json.loads(self.tokenizer.to_str())
        words = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or words.get("type") != "ByteLevel" or words["add_prefix_space"]:
            raise ValueError(f"{vocabulary} is not a plain byte-level vocabulary")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(" " in s for s in self.special):
            raise ValueError(f"{vocabulary} has special tokens with spaces")
        self.known: dict[str, int] = {}
        self.known_characters = 0

    def _parts(self, piece: str) -> list[str]:
        """A long piece in parts of bounded length, as far as it has boundaries."""
        if any(s in piece for s in self.special):
            return [piece]
        parts, start, last = [], 0, 0
        for found in _INNER_BOUNDARY.finditer(piece):
            if found.start() - start > LONG_PIECE and last > start:
                parts.append(piece[start:last])
                start = last
            last = found.start()
        if len(piece) - start > LONG_PIECE and last > start:
            parts.append(piece[start:last])
            start = last
        return [*parts, piece[start:]]

    def _encode(self, pieces: list[str]) -> None:
        """Learn the lengths of `pieces`, in calls of about equal size."""
        call, size = [], 0
        for number, piece in enumerate(pieces, 1):
            call.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES or number == len(pieces):
                encoded = self.tokenizer.encode_batch_fast(call, add_special_tokens=False)
                self.known.update(zip(call, map(len, encoded)))
                self.known_characters += size
                call, size = [], 0

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = []
        for text in texts:
            first, *others = _WORD_START.split(text)
            pieces = [first, *[" " + piece for piece in others]]
            if len(text) > LONG_PIECE:
                pieces = [part for p in pieces for part in (self._parts(p) if len(p) > LONG_PIECE else [p])]
            cut.append(pieces)
        if self.known_characters > KNOWN_CHARACTERS:
            self.known, self.known_characters = {}, 0
        self._encode([p for p in set().union(*cut) if p not in self.known])
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


def byte_groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in groups of about BATCH_BYTES; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        length = text.as_buffer().size if text.is_valid else 0
        if group and size + length > BATCH_BYTES:
            yield group
            group, size = [], 0
        group.append(text.as_py() or "")
        size += length
    if group:
        yield group


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, `n_bytes`, `n_tokens`) of every row of `docs`, under a byte-level vocabulary.

    Begin and end tokens are not counted; the text of a special token counts as that token,
    as the tokenizer reads it by default. A null or empty text has no bytes and no tokens.
    Repeated rows and rows without an id are counted like any other, other columns are
    ignored, and an empty table gives no rows. Nothing is shuffled.
    """
    source = docs.select(docs[id_column].alias("id"), F.octet_length(docs[text_column]).alias("n_bytes"),
                         docs[text_column].alias("text"))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            tokens = [n for group in byte_groups(batch["text"]) for n in counter.counts(group)]
            sizes = batch["n_bytes"].cast(pa.int64()).fill_null(0)
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, pa.array(tokens, pa.int64())], names=schema.names)

    return source.mapInArrow(run, schema)
