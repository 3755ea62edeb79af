"""Spelling variants against a comparison of all words; all texts are made up."""

import collections
import random
import re
from workledger.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_share_a_key():
    rng = random.Random(5)
    for _ in range(2000):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice(["", "e", "z"]) + word[at + rng.randrange(2) :]
        if differ_by_one(word, other):
            assert set(spelling.signatures(word)) & set(spelling.signatures(other))


def test_the_vocabulary_is_never_broadcast(spark, tmp_path, capsys):
    words = spark.createDataFrame([("harbour", 9), ("harbor", 3), ("winter", 4)], "word string, n long")
    words.write.parquet(str(tmp_path / "words"))
    near = spelling.near_words(spark.read.parquet(str(tmp_path / "words")))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, near.collect())) == [("harbor", "harbour"), ("harbour", "harbor")]
