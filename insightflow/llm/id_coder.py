"""A range coder for token ids, driven by predictions from the two ids before, the one before, and none.

Ids are cut into blocks that are coded on their own, each with fresh predictions and a checksum. Two
guesses are made for every id: what last followed the two ids before it, and what last followed the
one before it. How much of the coder's range a guess gets is mixed from two adaptive chances, one by how
often the guess held in its place, one by how the last guesses fared. The rest of the range is
shared by how frequent each id is in the whole call, a table that is stored once. So every id goes
through the coder, in a single step. All arithmetic is on integers, so any machine reads what another
wrote. The blocks of a call are coded side by side as numpy lanes.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
SLOTS = 512
# The low end and the width of a range have 48 bits, which leave it in words of 16.
WORD = 16
TOP, MASK = 1 << 2 * WORD, (1 << 3 * WORD) - 1
# A range is never narrower than this, so that each of 2**21 ids still finds a part of its own.
NARROW = 1 << 28
MOST_SURE, LEAST_REST = 15, 64
_SQUASH = np.clip(np.rint(4096 / (1 + np.exp(-np.arange(-2047, 2048) / 256))), 1, 4095).astype(np.int64)
_STRETCH = np.clip(np.searchsorted(_SQUASH, np.arange(4096)) - 2047, -2047, 2047)


class _Guesses:
    """Both guesses of every lane and the chances, of 4096, that they hold."""

    def __init__(self, lanes: int) -> None:
        self.lane = np.arange(2 * lanes).reshape(2, lanes)
        self.base = self.lane * SLOTS
        # What followed last, times 16, and how often in a row it has held.
        self.followers = np.full(2 * lanes * SLOTS, -1, np.int32)
        self.by_trust, self.by_record = np.full(2 * lanes * 16, 1024, np.int64), np.full(2 * lanes * 16, 1024, np.int64)
        self.record = np.zeros((2, lanes), np.int64)
        self.weights = np.full((2, 2, lanes), 1 << 15, np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def make(self) -> tuple[np.ndarray, np.ndarray]:
        one = self.last * 40503
        self.slots = self.base + (np.stack([one + self.before * 30011, one]) >> 4 & SLOTS - 1)
        held = self.followers[self.slots]
        self.guess, self.trust = held >> 4, held & 15
        self.open = held >= 0
        self.open[1] &= self.guess[0] != self.guess[1]
        self.places = self.lane * 16 + self.trust, self.lane * 16 + self.record
        self.chances = self.by_trust[self.places[0]], self.by_record[self.places[1]]
        self.sides = _STRETCH[self.chances[0]], _STRETCH[self.chances[1]]
        mixed = self.weights[0] * self.sides[0] + self.weights[1] * self.sides[1] >> 16
        self.chance = _SQUASH[np.minimum(np.maximum(mixed, -2047), 2047) + 2047]
        share = self.chance * self.open
        share[0] = np.minimum(share[0], 4096 - LEAST_REST)
        share[1] = np.minimum(share[1], 4096 - LEAST_REST - share[0])
        return self.guess, share

    def learn(self, ids: np.ndarray) -> None:
        right = self.guess == ids
        hit = right.astype(np.int64) << 12
        error = (hit - self.chance) * self.open
        for weight, side in zip(self.weights, self.sides):
            weight += side * error >> 10
        for table, place, chance in zip((self.by_trust, self.by_record), self.places, self.chances):
            table[place] = np.minimum(np.maximum(chance + ((hit - chance) * self.open >> 4), 1), 4095)
        self.record = np.where(self.open, (self.record << 1 | right) & 15, self.record)
        self.followers[self.slots] = ids << 4 | np.where(right, np.minimum(self.trust + 1, MOST_SURE), 0)
        self.before, self.last = self.last, ids


class _Range:
    """The part of the number line that each lane has narrowed down to."""

    def __init__(self, lanes: int) -> None:
        self.low, self.width = np.zeros(lanes, np.int64), np.full(lanes, MASK, np.int64)

    def settled(self):
        """Lanes whose leading word can't change any more, until there are none; each is shifted out after its turn."""
        low, width = self.low, self.width
        lanes = np.flatnonzero(((low ^ low + width) < TOP) | (width < NARROW))
        while len(lanes):
            start, size = low[lanes], width[lanes]
            # A narrow range across a word's edge is cut at the edge.
            size = np.where((start ^ start + size) < TOP, size, -start & NARROW - 1)
            yield lanes, start >> 2 * WORD
            low[lanes], width[lanes] = start, size = start << WORD & MASK, size << WORD
            lanes = lanes[((start ^ start + size) < TOP) | (size < NARROW)]


def _shares(counts: np.ndarray) -> np.ndarray:
    """Parts of a power of two, at least one for each id and the rest by its count."""
    total = 1 << max(16, int(len(counts)).bit_length() + 1)
    shares = 1 + counts * (total - len(counts)) // max(1, int(counts.sum()))
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


def _narrow(coder: _Range, share: np.ndarray, which: np.ndarray, start: np.ndarray, size: np.ndarray, bits: int) -> np.ndarray:
    """Moves each lane to the part of guess 0 or 1, or to that of an id of the table; returns how far it moved."""
    unit = coder.width >> 12
    guessed = share[0] + share[1]
    rest = unit * (4096 - guessed) >> bits
    moved = np.where(which == 0, 0, unit * np.where(which == 1, share[0], guessed) + np.where(which == 2, rest * start, 0))
    coder.width = np.where(which == 2, rest * size, unit * np.where(which == 0, share[0], share[1]))
    coder.low = coder.low + moved
    return moved


def encode(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Codes ids below 2**21: a table of (ids, words, crc32) per block, the ids with their counts, and the words."""
    blocks = max(1, -(-len(ids) // BLOCK))
    counts = np.bincount(ids, minlength=1)
    known = np.flatnonzero(counts) if len(ids) else np.zeros(1, np.int64)
    places, counts = np.cumsum(counts > 0) - 1, counts[known]
    shares = _shares(counts)
    starts, bits = np.cumsum(shares) - shares, int(shares.sum()).bit_length() - 1
    steps = np.zeros(blocks * BLOCK, np.int64)
    steps[: len(ids)] = places[ids]
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T)
    coder, guesses = _Range(blocks), _Guesses(blocks)
    owners, words = [], []
    for now in steps[: min(BLOCK, max(1, len(ids)))]:
        guess, share = guesses.make()
        held = (guess == now) & (share > 0)
        _narrow(coder, share, np.where(held[0], 0, np.where(held[1], 1, 2)), starts[now], shares[now], bits)
        for lanes, word in coder.settled():
            owners.append(lanes.astype(np.int32))
            words.append(word.astype("<u2"))
        guesses.learn(now)
    # The last words name a number inside the final range.
    for shift in (2 * WORD, WORD, 0):
        owners.append(np.arange(blocks, dtype=np.int32))
        words.append((coder.low >> shift).astype("<u2"))
    owner = np.concatenate(owners)
    codes = np.concatenate(words)[np.argsort(owner.astype(np.uint16) if blocks < 1 << 16 else owner, kind="stable")]
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - (blocks - 1) * BLOCK
    sums = [zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(blocks)]
    table = np.stack([sizes, np.bincount(owner, minlength=blocks), sums]).astype("<u4")
    return table.tobytes(), np.stack([known, counts]).astype("<u4").tobytes(), codes.tobytes()


def decode(table: bytes, frequencies: bytes, codes: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; a block whose checksum differs raises ValueError."""
    sizes, lengths, sums = np.frombuffer(table, "<u4").reshape(3, -1).astype(np.int64)
    known, counts = np.frombuffer(frequencies, "<u4").reshape(2, -1).astype(np.int64)
    shares = _shares(counts)
    starts, bits = np.cumsum(shares) - shares, int(shares.sum()).bit_length() - 1
    owners = np.repeat(np.arange(len(known)), shares)
    words = np.append(np.frombuffer(codes, "<u2"), np.zeros(3, np.uint16)).astype(np.int64)
    at = np.cumsum(lengths) - lengths + 3
    # How far the coded number lies above the low end of the range.
    above = words[at - 3] << 2 * WORD | words[at - 2] << WORD | words[at - 1]
    coder, guesses = _Range(len(sizes)), _Guesses(len(sizes))
    out = np.zeros((int(sizes.max()), len(sizes)), np.int64)
    for step in range(len(out)):
        guess, share = guesses.make()
        unit, guessed = coder.width >> 12, share[0] + share[1]
        which = np.where(above < unit * share[0], 0, np.where(above < unit * guessed, 1, 2))
        slot = (above - unit * guessed) // (unit * (4096 - guessed) >> bits)
        found = owners[np.minimum(np.maximum(slot, 0), len(owners) - 1)]
        now = np.where(which == 2, found, np.where(which == 0, guess[0], guess[1]))
        above -= _narrow(coder, share, which, starts[now], shares[now], bits)
        for lanes, _ in coder.settled():
            above[lanes] = above[lanes] << WORD | words[np.minimum(at[lanes], len(words) - 1)]
            at[lanes] += 1
        guesses.learn(now)
        out[step] = now
    blocks = [known[row[:n]].astype("<u4") for row, n in zip(out.T, sizes)]
    for i, (block, crc) in enumerate(zip(blocks, sums)):
        if zlib.crc32(block.tobytes()) != crc:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return np.concatenate(blocks)
