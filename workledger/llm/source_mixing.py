"""Mixing documents so that domains reach target shares of the tokens.

A document belongs to every domain to a degree: a classifier learnt from a
labelled table predicts its posteriors.  Each document then gets a rate, how
often to use it, such that the expected tokens of each domain meet their
targets while rates stay close to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.text_classifier import classify, fit_classifier
from workledger.session import materialize


def _rates(posteriors: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(least, rates - posteriors @ step)
    return rates


def _domain_sums(members: DataFrame, width: int, of) -> np.ndarray:
    """The sum over all documents of ``of(posteriors, tokens)``, an array of ``width`` numbers per batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                part = of(np.stack(batch["probabilities"]), batch["n_words"].to_numpy(float))
                yield pd.DataFrame({"place": range(width), "part": np.ravel(part)})

    parts = members.mapInPandas(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("part"))
    sums = np.zeros(width)
    for row in parts.collect():
        sums[row["place"]] = row["part"]
    return sums


def fit_steps(members: DataFrame, share: np.ndarray, least: float, grow: bool, tolerance: float = 1e-4, most_steps: int = 40) -> list[np.ndarray]:
    """Gradient steps that lead from rates of one to rates that meet the targets.

    Minimises the squared distance of expected domain tokens from their
    targets by projected gradient descent over one rate per document.  The
    distance is measured in the metric of the domains' overlap, in which a step
    of length one is safe.  A rate follows from a document's posteriors and the
    steps so far, so a pass over the documents only brings back one sum per domain.
    """
    k = len(share)
    overlap = _domain_sums(members, k * k, lambda p, n: (p * n[:, None]).T @ p).reshape(k, k)
    now = overlap.sum(axis=1)
    if not now.sum():
        return []
    total = (now / share)[share > 0].max() if grow else now.sum()
    inverse = np.linalg.pinv(overlap, rcond=1e-9)
    steps: list[np.ndarray] = []
    for _ in range(most_steps):
        excess = now - total * share
        if abs(excess).max() <= tolerance * total:
            break
        steps.append(inverse @ excess)
        now = _domain_sums(members, k, lambda p, n: _rates(p, steps, least) * n @ p)
    return steps


def mix_to_weights(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, grow: bool = False, most: int = 2_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``domain`` (the likeliest), ``rate`` and ``copies`` of every document.

    ``labelled`` has ``doc_id`` and ``label``, a domain; ``weights`` has the
    target share of tokens of each domain (absent ones: 0).  ``least`` is the
    lowest rate.  The total of tokens stays as it is, or with ``grow`` rises
    until no domain has to shrink.  ``copies`` rounds the rate up or down by a
    hash of the id, so that its mean is the rate.  Without labels all rates are 1.
    """
    model = fit_classifier(docs, labelled, most)
    members = materialize(classify(docs, model), "domain-posteriors")
    share = np.array([weights.get(c, 0.0) for c in model.classes])
    steps = fit_steps(members, share / share.sum(), least, grow) if share.sum() > 0 else []

    @F.pandas_udf("double")
    def rate(posteriors: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(posteriors), steps, least))

    domains = F.array(*(F.lit(c).cast("string") for c in model.classes))
    likeliest = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return members.select(
        "doc_id", "n_words", F.element_at(domains, likeliest).alias("domain"), rate("probabilities").alias("rate")
    ).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
