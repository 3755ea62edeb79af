"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and telephone numbers.  A
word in the same document may disclose such a value too: if the word hardly
occurs without the value, whoever knows the word knows the value.  This is
measured over the whole corpus as the share of the value's information that the
word carries,

    pmi(value, word) / information(value)
        = log(N n(value, word) / (n(value) n(word))) / log(N / n(value)),

with n counting documents.  Words above a threshold are marked as well, wherever
they occur, as they disclose the value also in documents that do not have it.

Everything is a DataFrame expression.  Possessive quantifiers and look-behinds
keep the patterns linear on long runs of letters or digits; their matches are
those of the plain patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.session import materialize

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
BLANK = "\0"
SPAN = "array<struct<start: int, place: int, kind: string, end: int, value: string>>"
_SPACE = r"[\x20\x09-\x0D]"
_UP_TO_255 = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its check digit."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_UP_TO_255}(\.{_UP_TO_255}){{3}}$"),
        "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also within a loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _walk(steps: Column, add: Callable[[Column, Column], Column], block: int = 100) -> Column:
    """The spans that ``add`` collects along ``steps``, from a struct of the place ``at`` and the ``spans`` so far.

    Adding to an array copies it, so spans are collected in blocks first.
    """
    state = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))
    starts = lambda every: F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(block))
    blocks = _with(steps, lambda every: F.transform(starts(every), lambda i: F.slice(every, i, block)))

    def add_block(done: Column, part: Column) -> Column:
        added = F.aggregate(part, state(done["at"], F.array().cast(SPAN)), add)
        return _with(added, lambda new: state(new["at"], F.concat(done["spans"], F.array(new["spans"]))))

    return F.flatten(F.aggregate(blocks, state(F.lit(0), F.array().cast(f"array<{SPAN}>")), add_block)["spans"])


def _spans(text: Column, matches: Column, kind: str, pattern: str, place: int) -> Column:
    """Where the matches lie: between the pieces that are left when the text is split at them."""
    # The last piece has no match after it.
    steps = F.zip_with(F.split(text, pattern, -1), matches, lambda piece, match: F.struct(F.length(piece).alias("skipped"), match.alias("match")))

    def add(done: Column, step: Column) -> Column:
        match, start = step["match"], done["at"] + step["skipped"]
        end = start + F.length(match)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    found = _walk(F.filter(steps, lambda step: step["match"].isNotNull()), add)
    return F.when(F.size(matches) > 0, F.filter(found, lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``spans``, in order of start and then of ``PATTERNS``."""
    text = F.col("text")
    matches = {kind: F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{kind}") for kind, p in PATTERNS.items()}
    found = docs.select("doc_id", "text", *keep, *matches.values())
    spans = [_spans(text, F.col(f"_{kind}"), kind, p, place) for place, (kind, p) in enumerate(PATTERNS.items())]
    return found.select("doc_id", "text", *keep, F.array_sort(F.concat(*spans)).alias("spans"))


def _blanked(text: Column) -> Column:
    """The text with each character of whatever looks like a value replaced by BLANK, so that places stay."""
    pattern = "|".join(PATTERNS.values())
    blank = lambda piece, match: F.concat(piece, F.repeat(F.lit(BLANK), F.coalesce(F.length(match), F.lit(0))))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), blank), "")


def _words_beside(text: Column) -> Column:
    """The distinct lower-case words of a text that have no part in a value."""
    words = F.array_distinct(F.split(F.lower(_blanked(text)), _SPACE + "+"))
    return F.filter(words, lambda w: (w != "") & ~F.contains(w, F.lit(BLANK)))


def _by_documents(rows: DataFrame, name: str, least: int) -> DataFrame:
    """For each ``name`` in at least ``least`` documents a hash of all their keys: equal for names that always go together."""
    key = F.xxhash64("key")
    # Sums of halves cannot overflow.
    halves = (F.sum(F.shiftright(key, 32)), F.sum(key.bitwiseAND(0xFFFFFFFF)))
    counted = rows.groupBy(name).agg(F.count("*").alias("n"), *(half.alias(f"_{i}") for i, half in enumerate(halves)))
    return counted.where(F.col("n") >= least).select(name, "n", F.xxhash64("n", "_0", "_1").alias("documents"))


def disclosing_terms(found: DataFrame, of_term: DataFrame, total: int, threshold: float, least: int) -> DataFrame:
    """Each ``term`` that carries at least ``threshold`` of the information of some value.

    A pair has to be seen in ``least`` documents; fewer are no evidence.
    ``of_term`` has the number of documents ``n_term`` with each term.
    Values that occur in the same documents are judged as one, and so are words.
    Thousands of addresses in copies of one log therefore make a single pair with
    its words, not one for each address and word.
    """
    names = F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))
    holders = found.where(F.size("spans") > 0)
    values = holders.select("key", F.explode(names).alias("value"))
    terms = materialize(holders.select("key", F.explode(_words_beside(F.col("text"))).alias("term")), "words-beside-values")
    of_value = _by_documents(values, "value", least).withColumnsRenamed({"n": "n_value", "documents": "value_in"})
    beside = _by_documents(terms, "term", least).join(of_term, "term")
    beside = materialize(beside.select("term", "n_term", F.xxhash64("documents", "n_term").alias("term_in")), "words-by-documents")
    information = F.log(F.lit(total) / F.col("n_value"))
    # A pair is in no more documents than the rarer of the two, so this bounds what they can share.
    most = F.log(F.lit(total) / F.greatest("n_value", "n_term"))
    values = values.join(of_value, "value").select("key", "value_in", "n_value").distinct()
    classes = terms.join(beside, "term").select("key", "term_in", "n_term").distinct()
    pairs = values.join(classes, "key").where((information > 0) & (most >= threshold * information))
    together = pairs.groupBy("value_in", "n_value", "term_in", "n_term").agg(F.count("*").alias("n_both"))
    shared = F.log(F.lit(total) * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    telling = together.where((F.col("n_both") >= least) & (shared >= threshold * information))
    return beside.join(telling, "term_in", "left_semi").select("term")


def _holding(found: DataFrame, terms: DataFrame, common: DataFrame) -> DataFrame:
    """``key`` and ``words``, as they are written, of the texts that have any of ``terms``.

    ``common`` has frequent words that are not among them; these are left out before the shuffle.
    """
    words = found.select("key", F.explode(F.array_distinct(F.split("text", _SPACE + "+"))).alias("word"))
    words = words.withColumn("term", F.lower("word")).join(F.broadcast(common), "term", "left_anti")
    return words.join(terms, "term").groupBy("key").agg(F.collect_set("word").alias("words"))


def _places(text: Column, words: Column) -> Column:
    """Spans of all places where one of ``words`` stands in the text outside of values."""

    def add(done: Column, word: Column) -> Column:
        end = done["at"] + F.length(word)
        span = F.struct(done["at"].alias("start"), F.lit(len(PATTERNS)).alias("place"), F.lit(TERM).alias("kind"), end.alias("end"), F.lower(word).alias("value"))
        found = F.when(F.array_contains(words, word), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), found.alias("spans"))

    return _walk(F.split(_blanked(text), _SPACE, -1), add)


def mark_personal_data(docs: DataFrame, threshold: float = 0.9, least: int = 3) -> DataFrame:
    """``doc_id`` and ``spans`` (start, place, kind, end, value) of every whole text.

    Besides the kinds of ``PATTERNS`` there are spans of the kind ``term``: all
    occurrences of words that disclose a value, in any text.  A null text counts
    as empty; each repeated row gets its own row and counts as one document.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.monotonically_increasing_id())
    found = materialize(find_personal_data(docs, "key"), "personal-data")
    total = found.count()
    terms = F.explode(F.array_distinct(F.split(F.lower("text"), _SPACE + "+"))).alias("term")
    of_term = found.select(terms).where("term <> ''").groupBy("term").agg(F.count("*").alias("n_term"))
    of_term = materialize(of_term, "documents-of-terms")
    disclosing = materialize(disclosing_terms(found, of_term, total, threshold, least), "disclosing-terms")
    # There are at most a thousand times as many of these as an average text has words.
    common = of_term.where(F.col("n_term") > total / 1000).select("term").join(disclosing, "term", "left_anti")
    holding = materialize(_holding(found, disclosing, common), "texts-with-terms")
    marked = F.when(F.col("words").isNotNull(), _places(F.col("text"), F.col("words"))).otherwise(F.array().cast(SPAN))
    return found.join(holding, "key", "left").select("doc_id", F.array_sort(F.concat("spans", marked)).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each value generalised to its kind, as in ``[email]``, and disclosing words removed.

    Of spans that overlap, the one that ends last is replaced in whole.
    """
    start = F.struct(text.alias("text"), F.length(text).alias("upto"))

    def cut(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        shorter = F.concat(F.substring(done["text"], F.lit(1), span["start"]), mark, F.substring(done["text"], span["end"] + 1, F.length(done["text"])))
        return F.when(span["end"] <= done["upto"], F.struct(shorter.alias("text"), span["start"].alias("upto"))).otherwise(done)

    return F.aggregate(F.reverse(spans), start, cut)["text"]
