"""Parties recorded more than once, recognised by their company or VAT numbers."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.operators.components import connected_components
from workledger.schema import TABLES
from workledger.session import materialize

Db = dict[str, DataFrame]

NUMBERS = ("identification_number", "vat")
REFERENCES = {name: [c.name for c in table.columns if c.references == "trade_subjects"] for name, table in TABLES.items()}
REFERRING_TABLES = tuple(name for name, columns in REFERENCES.items() if columns)


def _links(parties: DataFrame, number: str) -> DataFrame:
    """Each party with the smallest id that has its number: a number shared by n parties costs n links.

    Numbers are compared without spaces and without regard to the case of A-Z.
    """
    plain = F.translate(number, ascii_lowercase + " ", ascii_uppercase)
    numbered = parties.select("id", plain.alias("number")).where("number <> ''")
    shared = numbered.groupBy("number").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # With the size of the shared numbers known, they can be looked up without shuffling all parties.
    shared = materialize(shared.select("number", "first"), "shared-numbers")
    return numbered.join(shared, "number").select(F.col("id").alias("a"), F.col("first").alias("b"))


def merged_parties(db: Db) -> DataFrame:
    """``id`` and ``party_id`` of every party that is merged into another, the smallest id among its records.

    Records belong together when they share either number, directly or through other records.
    """
    links = reduce(DataFrame.unionByName, [_links(db["trade_subjects"], number) for number in NUMBERS])
    found = connected_components(links).where("node <> root")
    return found.select(F.col("node").alias("id"), F.col("root").alias("party_id"))


def with_party_ids(db: Db, merged: DataFrame) -> DataFrame:
    """``id`` and ``party_id`` of every stored party; one that was not merged is its own."""
    parties = db["trade_subjects"].select("id").join(merged, "id", "left")
    return parties.select("id", F.coalesce("party_id", "id").alias("party_id"))


def _kept(parties: DataFrame, merged: DataFrame) -> DataFrame:
    """The parties that stay; one is an own party if any of its records was."""
    own = parties.where("me").join(merged, "id").select(F.col("party_id").alias("id"), F.lit(True).alias("_own")).distinct()
    kept = parties.join(merged, "id", "left_anti").join(own, "id", "left")
    return kept.withColumn("me", F.coalesce("_own", "me")).select(*parties.columns)


def _repointed(df: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    """``df`` with references to merged parties replaced; all others stay, NULL and unknown ones too."""
    out = df
    for column in columns:
        moved = merged.select(F.col("id").alias(column), F.col("party_id").alias("_party"))
        out = out.join(moved, column, "left").withColumn(column, F.coalesce("_party", column)).drop("_party")
    return out.select(*df.columns)


def with_parties_merged(db: Db, merged: DataFrame) -> Db:
    """``trade_subjects`` with one row per party, and every table of ``db`` that refers to parties pointing at those."""
    referring = {name: _repointed(db[name], REFERENCES[name], merged) for name in REFERRING_TABLES if name in db}
    return {"trade_subjects": _kept(db["trade_subjects"], merged), **referring}
