"""Which strings of a fixed length repeat in a text, by induced suffix sorting on disk.

Suffixes are of two kinds: smaller or larger than the suffix after them.  The
leftmost ones of each run of smaller suffixes are sorted first, by naming the
text between them and sorting the names, recursively in pairs.  From their
order the larger suffixes are induced by one scan upwards, and from those the
smaller ones by one scan downwards.  Both scans keep a priority queue by first
byte whose entries are (position, length of the prefix shared with the entry
before).  It holds whole runs, in numpy arrays, and moves them to disk beyond
a fixed size.  Shared prefixes are followed up to the wanted length only, and
so is the order.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np



def pack(at: np.ndarray, shared: np.ndarray | int) -> np.ndarray:
    """Entries as one number each: the position, then the shared length (at most 255) in the last byte."""
    return at.astype(np.int64) << 8 | np.asarray(shared, np.int64)


def positions(run: np.ndarray) -> np.ndarray:
    return run >> 8


def shared_of(run: np.ndarray) -> np.ndarray:
    return run.astype(np.uint8)


class RunQueue:
    """First-in, first-out runs of entries by first byte, kept in a file beyond ``memory`` entries."""

    def __init__(self, memory: int):
        self.memory, self.held = memory, 0
        self.recent: dict[int, list[np.ndarray]] = defaultdict(list)
        self.stored: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.file = tempfile.TemporaryFile()

    def push(self, byte: int, entries: np.ndarray) -> None:
        self.recent[byte].append(entries)
        self.held += len(entries)
        if self.held > self.memory:
            for b, runs in self.recent.items():
                for run in filter(len, runs):
                    self.stored[b].append((self.file.seek(0, 2), len(run)))
                    self.file.write(run.tobytes())
            self.recent.clear()
            self.held = 0

    def pop(self, byte: int, latest_first: bool = False) -> Iterator[np.ndarray]:
        """Yield the runs that wait under ``byte``: those in the file one by one, the recent ones as one."""
        stored, recent = self.stored.pop(byte, []), self.recent.pop(byte, [])
        self.held -= sum(map(len, recent))
        parts = [*stored, np.concatenate(recent)] if recent else stored
        for part in reversed(parts) if latest_first else parts:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1] * 8), np.int64)
            if len(part):
                yield part


def shared_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``.  ``text`` ends in 8 spare bytes."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    out = np.full(len(a), most, np.int64)
    live = np.arange(len(a))
    for done in range(0, most, 8):
        last = len(words) - 1
        differ = words[np.minimum(a[live] + done, last)] ^ words[np.minimum(b[live] + done, last)]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        out[live[ended]] = np.minimum(done + (np.frexp(lowest.astype(float))[1] - 1) // 8, most)
        live = live[~ended]
        if not len(live):
            break
    return out


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """min(values[low : high + 1]) for many ranges at once."""
    out = np.empty(len(low), values.dtype)
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    table, k = values, 0
    while len(low):
        here = level == k
        out[here] = np.minimum(table[low[here]], table[high[here] - (1 << k) + 1])
        if k >= level.max():
            break
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
        k += 1
    return out


class _Scan:
    """One scan over the suffixes, upwards or downwards, that induces those one byte longer."""

    def __init__(self, text: np.ndarray, most: int, up: bool, memory: int):
        self.text, self.most, self.up = text, most, up
        self.queue = RunQueue(memory)
        self.since = np.zeros(256, np.int64)

    def induce(self, byte: int, run: np.ndarray, equal: bool) -> None:
        """Queue the suffixes that start one byte before those of ``run``, which start with ``byte``."""
        at = positions(run)
        before = self.text[at - 1]
        wanted = (before > byte if self.up else before < byte) | (equal & (before == byte))
        chosen = np.flatnonzero(wanted & (at > 0))
        shared = shared_of(run)
        if len(chosen):
            order = np.argsort(before[chosen], kind="stable")
            chosen = chosen[order]
            target = before[chosen]
            first = np.ones(len(chosen), bool)
            first[1:] = target[1:] != target[:-1]
            low = np.where(first, 0, np.concatenate([[0], chosen[:-1] + 1]))
            least = _least_between(shared, low, chosen).astype(np.int64)
            least[first] = np.minimum(least[first], self.since[target[first]])
            entries = pack(at[chosen] - 1, np.minimum(least + 1, self.most))
        self.since = np.minimum(self.since, int(shared.min()))
        if len(chosen):
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(chosen))
            rest = np.append(np.minimum.accumulate(shared[::-1])[::-1], self.most)
            self.since[target[starts]] = rest[chosen[ends - 1] + 1]
            for a, b in zip(starts, ends):
                self.queue.push(int(target[a]), entries[a:b])

    def run(self, seeds) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (byte, run) of the induced suffixes in order.  ``seeds(byte)`` gives the sorted known ones."""
        for byte in range(256) if self.up else range(255, -1, -1):
            self.since[:] = 0
            last = None
            while runs := list(self.queue.pop(byte)):
                for run in runs:
                    yield byte, run
                    self.induce(byte, run, True)
                    last = positions(run[-1:])
            for run in seeds(byte):
                first = positions(run[:1])
                joint = 0 if last is None else shared_prefix(self.text, last, first, self.most)
                self.induce(byte, np.append(pack(first, joint), run[1:]), False)
                last = positions(run[-1:])


def _by_byte(text: np.ndarray, at: np.ndarray, shared: np.ndarray):
    """Seeds from suffixes in order."""
    entries = pack(at, shared)
    first = text[at]
    cuts = np.searchsorted(first, np.arange(257))
    return lambda byte: [entries[cuts[byte] : cuts[byte + 1]]] if cuts[byte] < cuts[byte + 1] else []


def _scans(text, seeds, most, memory) -> Iterator[tuple[bool, np.ndarray]]:
    """Both scans: (upwards?, run) for all suffixes, each kind in its order."""
    larger = RunQueue(memory)
    for byte, run in _Scan(text, most, True, memory).run(seeds):
        larger.push(byte, run)
        yield True, run

    def downwards(byte: int) -> Iterator[np.ndarray]:
        after = 0
        for run in larger.pop(byte, latest_first=True):
            shared = shared_of(run)
            yield pack(positions(run)[::-1], np.append(after, shared[:0:-1]))
            after = shared[0]

    for _, run in _Scan(text, most, False, memory).run(downwards):
        yield False, run


def _leftmost_smaller(text: np.ndarray) -> np.ndarray:
    """Positions whose suffix is smaller than the next while the one before is larger."""
    change = np.sign(np.diff(text.astype(np.int16)))
    at = np.where(change != 0, np.arange(len(change)), len(change))
    following = np.minimum.accumulate(at[::-1])[::-1]
    smaller = np.append(np.append(change, -1)[following] > 0, True)
    return np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _sort_leftmost(text: np.ndarray, at: np.ndarray, most: int, memory: int) -> np.ndarray:
    """``at`` in suffix order, as far as the first ``most`` bytes tell."""
    rough = at[np.argsort(text[at], kind="stable")]
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[at] = True
    seeds = _by_byte(text, rough, 0)
    smaller = [positions(run) for up, run in _scans(text, seeds, most, memory) if not up]
    found = [run[is_leftmost[run]] for run in smaller]
    place = np.zeros(len(text), np.int64)
    place[at] = np.arange(len(at))
    ordered = np.append(at[-1:], np.concatenate([at[:0], *found])[::-1])
    length = np.append(np.diff(at), 0)[place[ordered]] + 1
    same = (length[1:] == length[:-1]) & (
        shared_prefix(text, ordered[1:], ordered[:-1], most) >= np.minimum(length[1:], most)
    )
    rank = np.empty(len(at), np.int64)
    rank[place[ordered]] = np.cumsum(np.append(True, ~same))
    step = 1
    while step < most and rank.max() < len(at):
        ahead = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (len(at) + 1) + ahead, return_inverse=True)[1] + 1
        step *= 2
    return at[np.argsort(rank, kind="stable")]


def repeated_starts(parts: list[bytes], length: int, memory: int = 4_000_000) -> list[np.ndarray]:
    """For each part, the sorted starts of its strings of ``length`` (2 to 255) bytes that start elsewhere too.

    Parts are UTF-8 (or hold no byte above 0xFD), and no string spans two.
    """
    raw = np.frombuffer(b"\xff".join([*parts, b"\xfe"]), np.uint8) + np.uint8(2)
    text = np.concatenate([raw, np.zeros(8, np.uint8)])
    body = text[: len(raw)]
    at = _leftmost_smaller(body)
    repeated = np.zeros(len(body), bool)
    if len(at):
        at = _sort_leftmost(text, at, length, memory)
        shared = np.append(0, shared_prefix(text, at[1:], at[:-1], length))
        last: dict[tuple[bool, int], int] = {}
        for up, run in _scans(text, _by_byte(text, at, shared), length, memory):
            here, pairs = positions(run), shared_of(run) >= length
            side = (up, int(text[here[0]]))
            before = np.append(last.get(side, here[0]), here[:-1])
            repeated[here[pairs]] = repeated[before[pairs]] = True
            last[side] = int(here[-1])
        for byte in range(256):
            if (True, byte) in last and (False, byte) in last:
                ends = np.array([last[True, byte]]), np.array([last[False, byte]])
                if shared_prefix(text, *ends, length)[0] >= length:
                    repeated[np.concatenate(ends)] = True
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    return [np.flatnonzero(repeated[a : a + max(0, n - length + 1)]) for a, n in zip(starts, sizes)]
