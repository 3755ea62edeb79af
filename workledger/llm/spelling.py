"""Spelling variants: words of a corpus that differ in one letter from a much commoner word.

Words are treated as sets of letters, each letter with its number of
occurrence.  One letter more, less or replaced changes at most two members of
the set.  The alphabet is dealt into parts; two changes leave all parts but two
as they are, so near words agree on the letters of some choice of the others.
Every word emits a signature for each choice, and words that share one are
compared.

The vocabulary grows with the corpus, and Spark takes the keys made from it for
far smaller than they are.  So tables of words are joined by a shuffle and never
sent whole to the driver and every executor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import comb

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from workledger.llm.texts import in_parts, slices
from workledger.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Letters by how often European languages use them, so that dealing them out in turn gives even parts.
LETTERS = "eainrtsoldumchgpbvfkzwjyxq"
PARTS = 4
_PART_OF = {letter: i % PARTS for i, letter in enumerate(LETTERS)}
CHANGED = 2
SIGNATURES_PER_LENGTH = 2 * comb(PARTS, CHANGED)
WORDS_AT_ONCE = 200_000


def ascii_lower(text: str) -> str:
    """The text with A to Z lower-cased, and nothing else."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, of words with enough letters and occurrences.

    Words are runs of letters with A to Z lower-cased.  Each task adds up its
    own words before they are shuffled.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column(1).to_pylist():
                    for piece in in_parts(text):
                        found.update(RUN.findall(ascii_lower(piece)))
                if len(found) > WORDS_AT_ONCE:
                    yield _as_batch(found, shortest)
                    found.clear()
        yield _as_batch(found, shortest)

    texts = docs.where("text is not null").select(F.lit(0).alias("unused"), "text")
    found = texts.mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _as_batch(found: Counter[str], shortest: int) -> pa.RecordBatch:
    words = [w for w in found if len(w) >= shortest]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])


def letter_signatures(word: str) -> list[str]:
    """The letters of a word without those of two parts, for every choice of the two."""
    parts = [""] * PARTS
    for letter in sorted(word):
        parts[_PART_OF.get(letter, ord(letter) % PARTS)] += letter
    return ["|".join(["-" if i in out else parts[i] for i in range(PARTS)]) for out in combinations(range(PARTS), CHANGED)]


def signatures(word: str) -> list[int]:
    """The keys of a word, of which any two near words share one.

    The change lies in one half of the shorter word, and the other half stands
    at the same end of both.  So each letter signature is joined with either half.
    The first ``SIGNATURES_PER_LENGTH`` keys take the word for the shorter one
    (or both for equally long), the others for the longer one.
    """
    keys = []
    letters = letter_signatures(word)
    for shorter in (len(word), len(word) - 1):
        head = shorter // 2
        halves = (f"{shorter}<{word[:head]}", f"{shorter}>{word[len(word) - shorter + head :]}")
        keys += [xxhash.xxh64_intdigest(half + "/" + s) - (1 << 63) for half in halves for s in letters]
    return keys


@F.pandas_udf(ArrayType(LongType()))
def _signatures(words: pd.Series) -> pd.Series:
    return words.map(signatures)


def near_words(words: DataFrame) -> DataFrame:
    """``a`` and ``b`` for all pairs of distinct words that differ by one inserted, deleted or replaced letter, both ways round."""
    keys = words.select("word", F.posexplode(_signatures("word")).alias("at", "key"))
    keys = keys.select("key", "word", (F.col("at") < SIGNATURES_PER_LENGTH).alias("shorter"))
    a, b = keys.alias("a"), keys.alias("b")  # both sides are the same, so that they are shuffled once
    roles = F.col("a.shorter") & (~F.col("b.shorter") | (F.col("a.word") < F.col("b.word")))
    near = F.levenshtein("a.word", "b.word", 1) == 1
    found = a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & F.when(roles, near).otherwise(False))
    found = found.select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()
    return found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b")))


def spelling_variants(docs: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the form it is a variant of.

    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The form is
    the commonest near word (the first in order, if several are) if it is at least
    ``times`` as common as the word, else null.  The root is where the forms lead in the end.
    """
    words = materialize(word_counts(docs), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")).hint("merge"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    common = F.coalesce(-F.col("best.less") >= times * F.col("n"), F.lit(False))
    found = words.join(best.hint("merge"), "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to.  Every round doubles the steps taken.

    Counts double with every form, so no path is long and none is a circle.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = materialize(forms.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")
