"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a wall-clock timestamp, fraction dropped."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def duration(start: Column | str = "start", stop: Column | str = "stop", wrap_midnight: bool = False) -> Column:
    """Length of a work interval in seconds, as ``long``.

    A stored interval keeps only times of day, so one that crosses midnight
    has ``stop < start`` and a negative length.  With ``wrap_midnight`` the
    length is taken modulo one day instead, always between 0 and 86399.
    """
    start = F.col(start) if isinstance(start, str) else start
    stop = F.col(stop) if isinstance(stop, str) else stop
    diff = stop.cast("long") - start.cast("long")
    if wrap_midnight:
        return F.pmod(diff, F.lit(SECONDS_PER_DAY).cast("long"))
    return diff


def name_key(name: Column | str) -> Column:
    """Case-insensitive identity of a task name: Unicode lower case, nothing else."""
    name = F.col(name) if isinstance(name, str) else name
    return F.lower(name)


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only, leaving every other character as it is."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


_LIKE_SPECIAL = {"%", "_", "\\"}


def contains_pattern(term: str) -> str:
    """A LIKE pattern matching any string that contains ``term``.

    ``%`` and ``_`` in the term keep their wildcard meaning and a backslash
    makes the next character literal.  A backslash before an ordinary
    character only stands for that character, so it is dropped (Spark would
    refuse it); a trailing backslash escapes the closing ``%``.
    """
    out = []
    i = 0
    while i < len(term):
        c = term[i]
        if c == "\\" and i + 1 < len(term):
            nxt = term[i + 1]
            out.append("\\" + nxt if nxt in _LIKE_SPECIAL else nxt)
            i += 2
            continue
        out.append(c)
        i += 1
    return "%" + "".join(out) + "%"


# Exact decimal type for sums of money: 20 integer and 18 fractional digits.
EXACT = "decimal(38,18)"


def exact_sum(value: Column) -> Column:
    """The sum of doubles as an aggregate that does not depend on the order of the rows.

    Values are added as exact decimals and rounded to a double once.  Only where a
    value or the sum has more than 20 digits before the point are they added as doubles.
    """
    exact = F.try_sum(value.try_cast(EXACT)).cast("double")
    fits = F.count(value) == F.count(value.try_cast(EXACT))
    return F.coalesce(F.when(fits, exact), F.sum(value))
