"""The audit of filters against applying them in every order."""

import collections
import re
from itertools import permutations

import numpy as np
from workledger.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def failed(text: str, copy: bool) -> str:
    words = WORD.findall(text)
    tests = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        copy,
    ]
    return "".join(f for f, test in zip("ABCDE", tests) if test)


def applied(docs: list[tuple], labels: dict) -> list[tuple]:
    first = {}
    for d in docs:
        if d[0] is not None:
            first[d[1] or ""] = min(d[0], first.get(d[1] or "", d[0]))
    found = {}
    for d in docs:
        fails = failed(d[1] or "", d[0] is not None and first[d[1] or ""] < d[0])
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                row = found.setdefault((d[2] or "", "".join(order), step + 1), collections.Counter())
                before, now = any(f in fails for f in order[:step]), name in fails
                row["kept"] += not before and not now
                row["removed"] += now and not before
                row["redundant"] += now and before
                row["unique"] += fails == name
                row["good"] += now and not before and labels.get(d[0], (0, 0))[0] == 1
                row["toxic"] += now and not before and labels.get(d[0], (0, 0))[1] == 1
    shares = collections.Counter()
    for (part, order, step), row in found.items():
        shares[part, order[step - 1]] += row["removed"]
    names = ["kept", "removed", "redundant", "unique", "good", "toxic"]
    return sorted((*key, *(row[n] for n in names), shares[key[0], key[1][key[2] - 1]]) for key, row in found.items())


def test_bits_are_counted_by_position():
    rng = np.random.default_rng(1)
    for size in [0, 1, 2, 3, 7, 1000, 4321]:
        words = rng.integers(0, 1 << 32, size).astype(np.uint32)
        expected = [(words.astype(np.int64) >> i & 1).sum() for i in range(32)]
        assert filter_audit.positional_counts(words).tolist() == expected


def test_a_very_long_text_is_judged_whole():
    text = " ".join(f"w{i}" for i in range(400_000))
    assert filter_audit.failed_by_text(text) == 0
    assert filter_audit.failed_by_text(text + " " + text) == 0b00010
    assert filter_audit.failed_by_text(text + " |") == 0b01000
