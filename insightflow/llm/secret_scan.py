"""Secrets in texts: known forms by pattern, and others like them by a linear-chain conditional random field.

The field tags each token as the begin of a secret, its inside or outside. It knows a token's shape, the
words and marks around it and how the whole text looks, but no fixed form, so it also finds keys under
names that no pattern lists. It learns from the values that the patterns find in a bounded sample of
the texts. Tokens are read for many texts at once with numpy; decoding is exact Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightflow.sources.tables import read_raw

# Fitting takes up to this many texts that name a secret and as many that don't, each of at most so many characters.
FIT_TEXTS, FIT_CHARACTERS = 1000, 20_000
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
SHORTEST = 6
CHUNK = 1 << 20
OUTSIDE, BEGIN, INSIDE = range(3)

_CODES = np.arange(256)
_UPPER, _LOWER, _DIGIT = ((_CODES >= a) & (_CODES <= b) for a, b in ((65, 90), (97, 122), (48, 57)))
_MARK, _OTHER = np.isin(_CODES, list(b"+/_.-")), _CODES >= 128
_IN_TOKEN = _UPPER | _LOWER | _DIGIT | _MARK | _OTHER
_HEX = _DIGIT | ((_CODES >= 97) & (_CODES <= 102))
_FOLDED = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint32)
# What stands between tokens: space, line break, quotes, equals sign, colon, anything else.
_GAP = np.select([_CODES == 32, _CODES == 10, np.isin(_CODES, list(b"\"'`")), _CODES == 61, _CODES == 58], range(5), 5)
_LENGTHS, _TURNS, _SHARES = np.array([4, 8, 12, 16, 20, 32, 64]), np.array([1, 2, 3, 5, 9]), np.array([0.01, 0.05, 0.2])
WORDS = 4096
# Feature groups: shape and length, turns between letters and digits, marks before, words before and after, whole text.
_SIZES = (32 * 8, 6 * 2, 36, WORDS, WORDS, 16)
_OFFSETS = np.cumsum((0, *_SIZES[:-1]))
# The neighbour that says nothing: there is none, or the fit hides it.
_NO_WORD = _OFFSETS[3:5]


def base_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the value of every known form, leftmost and without overlap within a kind."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(n in lowered for n in NAMES):
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= SHORTEST]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]


class Tokens:
    """Tokens of some texts: where they start and end in ``data``, the text of each, and their feature numbers."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b"\n" * 2 + b"\n".join(texts) + b"\n" * 10, np.uint8)
        self.text_starts = np.cumsum([2] + [len(t) + 1 for t in texts])
        data, inside = self.data, _IN_TOKEN[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = starts, ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(starts, self.text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        def count(mask: np.ndarray) -> np.ndarray:
            total = np.cumsum(mask, dtype=np.int32)
            return total[ends - 1] - total[starts - 1]

        length, digits = ends - starts, _DIGIT[data]
        n_digits = count(digits)
        has = [count(_UPPER[data]), count(_LOWER[data]), n_digits, count(_MARK[data]), count(_OTHER[data])]
        shape = sum((n > 0).astype(np.int64) << i for i, n in enumerate(has)) * 8 + np.searchsorted(_LENGTHS, length, "right")
        turns = count(np.append(False, digits[1:] != digits[:-1]) & inside)
        form = np.searchsorted(_TURNS, turns, "right") * 2 + (count(_HEX[data]) == length)
        before = _GAP[data[starts - 1]] * 6 + _GAP[data[starts - 2]]
        word = length.astype(np.uint32)
        for i in range(8):
            word = word * np.uint32(0x01000193) + np.where(i < length, _FOLDED[data[starts + i]], np.uint32(0))
        word = ((word >> np.uint32(16)) ^ word).astype(np.int64) % (WORDS - 1) + 1
        same = np.append(self.text_of[1:] == self.text_of[:-1], False)
        following = np.where(same, np.append(word[1:], 0), 0) if len(word) else word
        leading = np.append(0, np.where(same[:-1], word[:-1], 0)) if len(word) else word
        sizes = np.diff(self.bounds)
        share = np.bincount(self.text_of, n_digits > 0, len(texts)) / np.maximum(sizes, 1)
        whole = np.searchsorted(_SHARES, share, "right") * 4 + np.searchsorted([50, 500, 5000], sizes, "right")
        self.features = np.stack([shape, form, before, leading, following, whole[self.text_of]], 1) + _OFFSETS


def _best(tokens: int, emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi tags of some runs of tokens side by side; everything around a run is outside."""
    tags, back = np.zeros(tokens, np.int8), np.zeros((tokens, 3), np.int8)
    if not len(starts):
        return tags
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = [int(np.searchsorted(-lengths, -step, "left")) for step in range(lengths[0])]
    score = moves[OUTSIDE] + emissions[starts]
    for step, n in enumerate(active[1:], 1):
        at, paths = starts[:n] + step, score[:n, :, None] + moves
        back[at] = paths.argmax(1)
        score[:n] = paths.max(1) + emissions[at]
    state = (score + moves[:, OUTSIDE]).argmax(1)
    for step, n in reversed(list(enumerate(active))):
        at = starts[:n] + step
        tags[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return tags


class SecretField:
    """Weights of the features for begin and inside (outside is 0), and of the moves between tags."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), 3))
        for column in features.T:
            scores[:, 1:] += self.weights[column]
        return scores

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The most likely tags. A token that no neighbouring tags could lift above outside ends a run, which keeps runs short."""
        emissions, m = self.emissions(tokens.features), self.moves
        lift = max(m[p, s] + m[s, n] - m[p, OUTSIDE] - m[OUTSIDE, n] for p in range(3) for n in range(3) for s in (BEGIN, INSIDE))
        is_open = emissions[:, 1:].max(1, initial=-np.inf) + lift >= 0
        first = np.append(True, tokens.text_of[1:] != tokens.text_of[:-1])[: len(is_open)]
        starts = np.flatnonzero(is_open & (first | ~np.append(False, is_open[:-1])[: len(is_open)]))
        last = np.append(first[1:], True)[: len(is_open)]
        ends = np.flatnonzero(is_open & (last | ~np.append(is_open[1:], False)[: len(is_open)]))
        return _best(len(is_open), emissions, starts, ends - starts + 1, m)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _fit(features: np.ndarray, known: np.ndarray, tags: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> SecretField:
    """Maximises the likelihood of the tags of equally long windows (Adam); unknown places count as outside."""
    n, width = tags.shape
    weights, moves = np.zeros((sum(_SIZES), 2)), np.zeros((3, 3))
    weights[: _SIZES[0]] = -1.0
    parts = [weights, moves]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    padded = np.pad(tags, ((0, 0), (1, 1)))
    truth = np.stack([tags == BEGIN, tags == INSIDE], -1).astype(float)
    true_moves = np.zeros((3, 3))
    np.add.at(true_moves, (padded[:, :-1], padded[:, 1:]), 1)
    for step in range(1, steps + 1):
        scores = np.zeros((n, width, 3))
        for column in np.moveaxis(features, -1, 0):
            scores[..., 1:] += weights[column]
        scores[..., 1:] = np.where(known[..., None], scores[..., 1:], -30.0)
        forward, backward = np.zeros((width, n, 3)), np.zeros((width, n, 3))
        forward[0], backward[-1] = moves[OUTSIDE] + scores[:, 0], moves[:, OUTSIDE]
        for t in range(1, width):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + moves, 1) + scores[:, t]
            backward[-1 - t] = _log_sum(moves + (scores[:, -t] + backward[-t])[:, None, :], 2)
        total = _log_sum(forward[-1] + moves[:, OUTSIDE], 1)
        chance = np.exp(forward + backward - total[:, None]).transpose(1, 0, 2)
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores.transpose(1, 0, 2)[1:] + backward[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        pairs[OUTSIDE] += chance[:, 0].sum(0)
        pairs[:, OUTSIDE] += chance[:, -1].sum(0)
        slope = np.where(known[..., None], truth - chance[..., 1:], 0.0)
        pull = np.stack([sum(np.bincount(c.ravel(), slope[..., k].ravel(), len(weights)) for c in np.moveaxis(features, -1, 0)) for k in range(2)], 1)
        for i, gradient in enumerate((pull / n - penalty * weights, (true_moves - pairs) / n - penalty * moves)):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient**2
            parts[i] += 0.1 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        weights[_NO_WORD] = 0.0
    return SecretField(weights, moves)


def _byte_places(data: bytes, places: Sequence[int]) -> np.ndarray:
    """Byte offsets of character offsets."""
    return np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))[np.asarray(places, np.int64)]


def fit_field(texts: Sequence[str], width: int = 12, seed: int = 7) -> SecretField | None:
    """Learns from windows around the values of known forms, around other tokens with digits, and elsewhere.

    None where the texts hold no known form.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    tokens = Tokens(encoded)
    tags = np.zeros(len(tokens.starts), np.int64)
    for i, (text, data) in enumerate(zip(texts, encoded)):
        spans = base_spans(text)
        if spans:
            low, high = (_byte_places(data, [s[k] for s in spans]) + tokens.text_starts[i] for k in (3, 2))
            for a, b in zip(np.searchsorted(tokens.ends, low, "right"), np.searchsorted(tokens.starts, high, "left")):
                tags[a:b] = np.where(tags[a:b] == BEGIN, BEGIN, INSIDE)
                tags[a] = BEGIN if a < b and (a == 0 or tags[a - 1] == OUTSIDE) else tags[a]
    begins = np.flatnonzero(tags == BEGIN)
    if not len(begins):
        return None
    rng, has_digit = np.random.default_rng(seed), (tokens.features[:, 0] // 8 & 4) > 0
    others = np.flatnonzero(has_digit & (tags == OUTSIDE))
    centres = np.concatenate([begins, rng.permutation(others)[:3000], rng.integers(0, len(tags), 3000)])
    places = centres[:, None] - rng.integers(1, width - 1, len(centres))[:, None] + np.arange(width)
    inside = np.clip(places, 0, len(tags) - 1)
    known = (places == inside) & (tokens.text_of[inside] == tokens.text_of[centres][:, None])
    features = tokens.features[inside]
    # Half of the windows are fitted without their words, so that shapes and marks count under new names too.
    features[rng.random(len(features)) < 0.5, :, 3:5] = _NO_WORD
    return _fit(features, known, np.where(known, tags[inside], OUTSIDE))


def _model_spans(texts: Sequence[bytes], field: SecretField) -> dict[int, list[tuple[int, int]]]:
    """Byte spans of tagged secrets by the number of their text."""
    tokens, found = Tokens(texts), {}
    tags = field.tags(tokens)
    for at in np.flatnonzero(tags):
        text = int(tokens.text_of[at])
        start, end = int(tokens.starts[at] - tokens.text_starts[text]), int(tokens.ends[at] - tokens.text_starts[text])
        spans = found.setdefault(text, [])
        if tags[at] == INSIDE and spans and tags[at - 1] != OUTSIDE:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return found


def scan(texts: Sequence[str | None], field: SecretField | None) -> Iterator[list[tuple[str, int, int]]]:
    """Kind, start and end (in characters) of the secrets of each text, by start and then in the order of ``KINDS``."""
    def chunks() -> Iterator[list[str]]:
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > CHUNK:
                yield held
                held, size = [], 0
        if held:
            yield held

    for some in chunks():
        encoded = [t.encode("utf-8", "replace") for t in some]
        added = _model_spans(encoded, field) if field else {}
        for i, text in enumerate(some):
            spans = [s[:3] for s in base_spans(text)]
            if i in added:
                characters = np.cumsum(np.frombuffer(encoded[i], np.uint8) & 0xC0 != 0x80)
                for start, end in added[i]:
                    a, b = int(characters[start]) - 1, int(characters[end - 1])
                    if b - a >= SHORTEST and all(b <= low or high <= a for _, low, high in spans):
                        spans.append(("model", a, b))
            yield sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def fit_on_sample(docs: DataFrame, limit: int = FIT_TEXTS, characters: int = FIT_CHARACTERS) -> SecretField | None:
    """Fits on up to ``limit`` texts that name a secret and ``limit`` others, chosen by a hash of their rows."""
    lowered = F.lower("text")
    named = F.col("text").contains("AKIA")
    for name in NAMES:
        named = named | lowered.contains(name)
    key = F.xxhash64("doc_id", "text")
    texts = docs.where(F.length("text").between(1, characters)).select(key.alias("key"), "text", named.alias("named"))
    keys = texts.select("key", "named").distinct().persist()
    try:
        chosen = [r.key for flag in (F.col("named"), ~F.col("named")) for r in keys.where(flag).orderBy("key").limit(limit).collect()]
    finally:
        keys.unpersist()
    sample = texts.select("key", "text").where(F.col("key").isin(chosen)).dropDuplicates(["key"]).toPandas().sort_values("key")
    return fit_field(sample["text"].tolist()) if len(sample) else None


def find_secrets(docs: DataFrame, field: SecretField | None) -> Column:
    """A column expression over ``text``: the secrets as an array of kind, start and end (in characters, end exclusive)."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in scan(texts.tolist(), shared.value)], dtype=object)

    return F.pandas_udf(found, "array<struct<kind:string,start:int,end:int>>")("text")


def secret_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the number of secrets of each known form, a digest of those, and all spans as text.

    NULL and empty texts hold none. Rows with equal or NULL ids are scanned like others.
    """
    docs = read_raw(spark, base, "documents").select("doc_id", "text")
    scanned = docs.select("doc_id", find_secrets(docs, fit_on_sample(docs)).alias("secrets"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "model")
    return scanned.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
