"""Finding secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find keys and assignments in their usual spelling. The random field tags
tokens as begin, inside or outside of a secret by their shape, by their neighbours and by
what the whole text looks like, so it also finds secrets whose spelling was altered, such
as shouted or quoted ones. It is trained on tokens that the patterns have marked.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch

# Documents whose tokens the random field is trained on, with and without a pattern's mark,
# examples of either kind, and tokens around each example.
MARKED_DOCUMENTS = 20_000
TRAINING_DOCUMENTS = 20_000
EXAMPLES = 2000
WINDOW = 8

KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
        r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
_NAMES = ("passw", "secret", "token", "apikey", "api_key")

_NAME = re.compile(r"(password|passwd|secret|token|api_?key)s?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")

# Features of a token, as bits: it names a secret, it assigns, it looks like a key.
NAMES, ASSIGNS, KEY, HEX, ACCESS, INLINE = (1 << k for k in range(6))
FEATURES = 6
OFFSETS = (0, -1, 1, -2, 2)  # of the tokens whose features count
COLUMNS = FEATURES * len(OFFSETS) + 2  # and a constant, and the share of keys in the text

OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order."""
    lower, spans = text.lower(), []
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def token_features(token: str) -> int:
    core = _EDGES.sub("", token).lower()
    if not core:
        return ASSIGNS if "=" in token or ":" in token else 0
    found = NAMES if _NAME.fullmatch(core) else 0
    if len(core) >= 16 and any(c.isdigit() for c in core):
        letters = sum(c.isalpha() for c in core)
        found |= KEY if letters and "@" not in core and "/" not in core else 0
        found |= HEX if letters and _HEX.fullmatch(core) else 0
        found |= ACCESS if core.startswith("akia") else 0
        found |= INLINE if _ASSIGN.search(token) else 0
    return found


class _KnownTokens(dict):
    def __missing__(self, token: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[token] = token_features(token)
        return value


def many_keys(codes: np.ndarray) -> bool:
    """Whether the text is full of keys, as lists of identifiers are."""
    return np.count_nonzero(codes & KEY) > 0.02 * len(codes)


def feature_rows(near: np.ndarray, key_list: np.ndarray | bool) -> np.ndarray:
    """Features of tokens from the codes around each: near[..., 2] is the token's own."""
    bits = 1 << np.arange(FEATURES)
    columns = [near[..., 2 + k, None] & bits > 0 for k in OFFSETS]
    file = np.ones((*near.shape[:-1], 2))
    file[..., 1] = key_list
    return np.concatenate([*columns, file], axis=-1).astype(float)


def neighbourhoods(codes: np.ndarray) -> np.ndarray:
    """For each token the codes from two before it to two after it."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate(([0, 0], codes, [0, 0])), 5)


def examples(texts: DataFrame) -> DataFrame:
    """Windows of tokens with their tags: all that patterns mark, and one more per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownTokens()
        for batch in batches:
            windows, lists, tags = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                tokens = [m.span() for m in re.finditer(r"\S+", text)]
                if len(tokens) < 2 * WINDOW + 1:
                    continue
                codes = np.array([known[text[a:b]] for a, b in tokens])
                own = np.zeros(len(tokens), int)
                starts = np.array([a for a, _ in tokens])
                centres = [WINDOW + zlib.crc32(text.encode()) % (len(tokens) - 2 * WINDOW)]
                for start, _, end in pattern_spans(text):
                    first = int(np.searchsorted(starts, start, "right")) - 1
                    last = int(np.searchsorted(starts, end)) - 1
                    if not own[first : last + 1].any():
                        own[first : last + 1] = INSIDE
                        own[first] = BEGIN
                        centres.append(min(max(first, WINDOW), len(tokens) - WINDOW - 1))
                for centre in centres[:50]:
                    at = slice(centre - WINDOW, centre + WINDOW + 1)
                    windows.append(neighbourhoods(codes)[at].ravel())
                    lists.append(many_keys(codes))
                    tags.append(own[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows, pa.list_(pa.int64())), pa.array(lists, pa.bool_()),
                 pa.array(tags, pa.list_(pa.int64()))],
                names=["codes", "key_list", "tags"],
            )

    return texts.mapInArrow(run, "codes array<long>, key_list boolean, tags array<long>")


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def train(x: np.ndarray, tags: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, tag) and transitions (tag, tag) of greatest penalised likelihood."""
    count, length, _ = x.shape
    weights, moves = np.zeros((COLUMNS, 3)), np.zeros((3, 3))
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4
    truth = np.eye(3)[tags]
    true_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        scores, allowed = x @ weights, moves + barred
        forward, backward = scores.copy(), np.zeros_like(scores)
        forward[:, 0, INSIDE] -= 1e4
        for t in range(1, length):
            forward[:, t] += _log_sum(forward[:, t - 1, :, None] + allowed, 1)
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(allowed + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1], 1)
        tag_share = np.exp(forward + backward - total[:, None, None])
        pair = forward[:, :-1, :, None] + allowed + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        slopes = (
            np.einsum("ntf,nti->fi", x, truth - tag_share) / count - 1e-3 * weights,
            (true_moves - np.exp(pair).sum((0, 1))) / count - 1e-3 * moves,
        )
        for k, (value, slope) in enumerate(zip((weights, moves), slopes)):
            scale[k] += slope**2
            value += 0.5 * slope / (np.sqrt(scale[k]) + 1e-8)
    return weights, moves + barred


def best_tags(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """Viterbi: the likeliest tags for a run of tokens that follows an outside one."""
    best, came = scores[0] + moves[OUTSIDE], []
    for row in scores[1:]:
        options = best[:, None] + moves
        came.append(options.argmax(0))
        best = options.max(0) + row
    tags = [int(best.argmax())]
    for step in reversed(came):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def model_spans(text: str, codes: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> list[tuple[int, int]]:
    """Spans that the random field tags as secrets.

    Features reach two tokens far, so tokens further than that from any marked one all look
    alike and are outside; only the runs between them are decoded.
    """
    marked = np.flatnonzero(codes)
    near = np.unique(np.clip(marked[:, None] + np.arange(-3, 4), 0, len(codes) - 1))
    runs = np.split(near, np.flatnonzero(np.diff(near) > 1) + 1)
    places, found = [m.span() for m in re.finditer(r"\S+", text)], []
    near_codes, key_list = neighbourhoods(codes), many_keys(codes)
    for run in runs:
        tags = best_tags(feature_rows(near_codes[run], key_list) @ weights, moves)
        for k, tag in enumerate(tags):
            if tag == BEGIN:
                last = k
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                found.append((places[run[k]][0], places[run[last]][1]))
    return found


def find_secrets(docs: DataFrame, scratch: Scratch, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of every document row: its id and `spans` of (kind, start, end).

    Spans are in order of start, then of KINDS; positions are code points, the end
    exclusive. "model" spans are those of the random field that touch no other. Null and
    empty texts have none. When the patterns mark nothing in any document there is nothing
    to learn from, and only pattern spans are returned.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Secrets may be rare, so documents that have some are chosen apart from the others.
    marks = scratch.save(texts.groupBy("id").agg(F.max(F.coalesce(F.col("text").rlike(_ANY), F.lit(False))).alias("marked")), "marks")
    marked, others = (
        marks.where(part).select("id").orderBy(F.xxhash64("id"), "id").limit(count)
        for part, count in (("marked", MARKED_DOCUMENTS), ("NOT marked", TRAINING_DOCUMENTS))
    )
    chosen = marked.union(others)
    windows = scratch.save(examples(texts.join(F.broadcast(chosen), "id")), "examples")
    order = F.xxhash64("codes", "key_list", "tags")
    secret = F.exists("tags", lambda t: t > 0)
    rows = [r for part in (secret, ~secret) for r in windows.where(part).orderBy(order).limit(EXAMPLES).collect()]
    model = None
    if any(max(r["tags"]) for r in rows):
        codes = np.array([r["codes"] for r in rows]).reshape(len(rows), 2 * WINDOW + 1, 5)
        x = feature_rows(codes, np.array([r["key_list"] for r in rows])[:, None])
        model = train(x, np.array([r["tags"] for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownTokens()
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = pattern_spans(text)
                codes = list(map(known.__getitem__, text.split())) if model else []
                if any(codes):
                    more = model_spans(text, np.array(codes), *model)
                    spans += [(a, 3, b) for a, b in more if all(b <= s or e <= a for s, _, e in spans)]
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)])
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(kind))], names=["id", "spans"])

    id_type = docs.schema[id_column].dataType.simpleString()
    result = texts.mapInArrow(run, f"id {id_type}, spans array<struct<kind: string, start: long, end: long>>")
    return result.withColumnRenamed("id", id_column)
