"""Splitting text for byte-level BPE without regular expressions.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character gets a symbol from a table over all code points and a glance
at the next characters.  A small automaton reads the symbols; the state before
a character and its symbol tell whether a piece starts there.  A symbol acts
as a function from state to state, and functions compose associatively, so the
text is cut into blocks: all blocks are composed side by side, a doubling scan
over the blocks gives the state in which each one starts, and the blocks are
then replayed side by side.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Symbols. A mark is an apostrophe that may open a contraction of one or two letters.
LETTER, NUMBER, OTHER, SPACE_BEFORE_TEXT, WHITE_BEFORE_TEXT, WHITE_BEFORE_WHITE, MARK_1, MARK_2, BREAK = range(9)
# States: what the characters so far leave open.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, LAST_1, LAST_2 = range(8)

WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
BLOCK = 256


@cache
def _classes() -> np.ndarray:
    """For each code point LETTER, NUMBER, OTHER or WHITE_BEFORE_WHITE."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8)
    table[[ord(c) for c in WHITE]] = WHITE_BEFORE_WHITE
    return table


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece starts, at ``symbol * 8 + state``."""
    after = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, WHITE_BEFORE_WHITE: IN_WHITE}
    for symbol, run in runs.items():
        after[symbol] = run
        starts[symbol, run] = False
    after[SPACE_BEFORE_TEXT] = AFTER_SPACE
    after[WHITE_BEFORE_TEXT] = FRESH
    after[MARK_1], after[MARK_2] = LAST_1, LAST_2
    for mark in (MARK_1, MARK_2):  # inside a run of others an apostrophe is one of them
        after[mark, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        starts[mark, [IN_OTHERS, AFTER_SPACE]] = False
    starts[[LETTER, NUMBER, OTHER], AFTER_SPACE] = False
    after[LETTER, [LAST_1, LAST_2]] = FRESH, LAST_1
    starts[LETTER, [LAST_1, LAST_2]] = False
    return after.ravel(), starts.ravel()


def _symbols(codes: np.ndarray) -> np.ndarray:
    symbol = _classes()[codes]
    white = symbol == WHITE_BEFORE_WHITE
    last = white[:-1] & ~white[1:]  # the end of the text counts as white space
    symbol[:-1][last] = np.where(codes[:-1][last] == ord(" "), SPACE_BEFORE_TEXT, WHITE_BEFORE_TEXT)
    marks = np.flatnonzero(codes == ord("'"))
    following = np.append(codes, [0, 0])
    one, two = following[marks + 1], following[marks + 2]
    symbol[marks[np.isin(one, [ord(c) for c in "stmd"])]] = MARK_1
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbol[marks[long]] = MARK_2
    return symbol


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` (code points) where a piece starts.

    ``breaks`` are the positions of line feeds that only separate texts: they
    belong to no text, and each counts as a piece of its own.
    """
    after, starts = _automaton()
    symbol = _symbols(codes)
    symbol[breaks] = BREAK
    padded = np.full(-(-len(codes) // BLOCK) * BLOCK, BREAK, np.uint8)
    padded[: len(codes)] = symbol
    rows = np.ascontiguousarray(padded.reshape(-1, BLOCK).T) * np.uint8(8)
    # The function of each block, as the state it ends in for every state it may start in.
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows.shape[1], 1))
    for row in rows:
        whole = after[row[:, None] + whole]
    step = 1
    while step < len(whole):  # block i then holds the composition of blocks 0 to i
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step], axis=1)
        step *= 2
    state = np.append(np.uint8(FRESH), whole[:-1, FRESH])
    found = np.empty(rows.shape, bool)
    for row, out in zip(rows, found, strict=True):
        at = row + state
        out[:] = starts[at]
        state = after[at]
    return np.flatnonzero(found.T.ravel()[: len(codes)])


def split_texts(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, in order; joined they are the text again."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(codes, ends)
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(joined)])]
    last = np.searchsorted(starts, ends).tolist()  # the separators' own pieces
    return [pieces[a:b] for a, b in zip([0, *(x + 1 for x in last)], last)]
