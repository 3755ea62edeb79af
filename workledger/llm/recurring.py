"""Runs of windows that may recur elsewhere, found without comparing texts.

A text is an array of numbers (words or bytes).  All hashes of the short grams
inside a window have a least value, its *key*: equal windows have equal keys,
wherever they occur.  Neighbouring windows mostly share their key, so a text
falls into runs of windows, several times fewer than it has windows.  Two runs
with the same key and *body* consist of the same windows.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(numbers: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size the hashes of all windows of that many numbers, by joining windows of half the size."""
    powers, length = {1: numbers}, 1
    while 2 * length <= max(sizes):
        half = powers[length]
        powers[2 * length] = half[:-length] + half[length:] * np.uint64(pow(_FACTOR, length, 1 << 64))
        length *= 2
    found = []
    for size in sizes:
        total, done = None, 0
        for length in sorted(powers, reverse=True):
            if size & length:
                part = powers[length][done : len(numbers) - (size - done - length)] * np.uint64(pow(_FACTOR, done, 1 << 64))
                total = part if total is None else total[: len(part)] + part
                done += length
        found.append(_mixed(total))
    return found


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def flank_size(window: int, gram: int) -> int:
    """How far to look on each side of a gram so that every window around it has one side in whole."""
    return -(-(window - gram) // 2)


def runs(numbers: np.ndarray, ends: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Text, start, size (in windows), key, body and flanks of each run, and how far from its start its gram lies.

    ``numbers`` has all texts in a row; ``ends`` are the places where each one
    ends.  Windows do not cross ends.  A run has no more windows than a window
    has numbers, so its first and last window cover it and give its body.  The
    flanks are 16-bit hashes of what lies left and right of the gram that gave
    the key, far enough that a window has one of the two in whole.
    """
    if len(numbers) < window:
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "size", "gram", "key", "body", "left", "right")}
    side = flank_size(window, gram)
    grams, whole, flank = window_hashes(numbers, (gram, window, side))
    # The lower half tells where the gram lies, so of equal grams in a window the leftmost gives the key.
    places = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum(grams >> np.uint64(32) << np.uint64(32) | places, window - gram + 1)
    starts = ends - np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), ends - starts)[: len(least)]
    at = np.arange(len(least))
    inside = at + window <= ends[text]
    fresh = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    begin = np.flatnonzero(fresh & inside)
    stop = np.append(np.flatnonzero(fresh), len(least))
    stop = np.minimum(stop[np.searchsorted(stop, begin, side="right")], ends[text[begin]] - window + 1)
    size = stop - begin
    body = _mixed(whole[begin] + whole[stop - 1] * np.uint64(3) + size.astype(np.uint64) * np.uint64(_FACTOR))
    gram_at = (least[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Beyond the ends of a text a flank is whatever comes next; no window of the text has it in whole.
    short = lambda places: (flank[np.clip(places, 0, len(flank) - 1)] >> np.uint64(48)).astype(np.int64)
    return {
        "text": text[begin],
        "start": begin - starts[text[begin]],
        "size": size,
        "gram": gram_at - begin,
        "key": grams[gram_at].view(np.int64),
        "body": body.view(np.int64),
        "left": short(gram_at - side),
        "right": short(gram_at + gram),
    }
