"""How likely contracts are to leave: a yearly exit rate that depends on age, sex
and mortality basis, learned from all past snapshots.

A contract with exit rate r leaves within t years with probability
1 - exp(-r * t), and ln r is linear in the features.  Exposures with equal
features, length and outcome are counted first; each Newton step then adds up
the gradient and curvature over these counts in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 50
SMALLEST_STEP = 1e-10


@dataclass
class ExitModel:
    """Weights of the logarithm of the yearly exit rate."""

    codes: list[str]
    weights: np.ndarray

    def rate(self) -> Column:
        return F.exp(_sum(features(self.codes), self.weights))


def _sum(columns: list[Column], weights: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * c for w, c in zip(weights, columns)), F.lit(0.0))


def features(codes: list[str]) -> list[Column]:
    """1, age in decades from 50, male, and each basis but the first; from ``age`` (months), ``sex`` and ``table_code``."""
    flags = [F.col("sex") == "M", *[F.col("table_code") == code for code in codes[1:]]]
    return [F.lit(1.0), (F.col("age") / F.lit(12.0) - 50) / 10, *[flag.cast("double") for flag in flags]]


def _slope(counts: DataFrame, codes: list[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised negative log-likelihood, its gradient and its second derivatives."""
    x, n = features(codes), len(weights)
    u = F.exp(_sum(x, weights)) * F.col("years")
    leaves = -F.expm1(-F.col("u"))  # the probability to leave
    ratio = F.col("u") * F.exp(-F.col("u")) / leaves
    gone = F.col("is_gone")
    terms = counts.select("n", "is_gone", *[c.alias(f"x{i}") for i, c in enumerate(x)], u.alias("u")).select(
        "*", F.when(gone, -F.ln(leaves)).otherwise(F.col("u")).alias("loss"), F.when(gone, -ratio).otherwise(F.col("u")).alias("d1"),
        F.when(gone, ratio * (F.col("u") - leaves) / leaves).otherwise(F.col("u")).alias("d2"))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = terms.agg(F.sum(F.col("n") * F.col("loss")), *[F.sum(F.expr(f"n * d1 * x{i}")) for i in range(n)],
                     *[F.sum(F.expr(f"n * d2 * x{i} * x{j}")) for i, j in pairs]).first()
    penalised = np.append(0.0, np.ones(n - 1))
    second = np.diag(penalised)
    for (i, j), value in zip(pairs, sums[1 + n:]):
        second[i, j] += value
        if i != j:
            second[j, i] += value
    return sums[0] + (penalised * weights ** 2).sum() / 2, np.array(sums[1:1 + n]) + penalised * weights, second


def learn_exits(observed: DataFrame, codes: list[str]) -> ExitModel | None:
    """The model that fits ``observed`` best (``age``, ``sex``, ``table_code``, ``years``, ``is_gone``),
    less half the squares of all weights but the first.  Exposures without length don't count.
    None unless some exposures ended with the contract leaving and others didn't."""
    counts = observed.where("years > 0").groupBy("age", "sex", "table_code", "years", "is_gone").agg(
        F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    seen = counts.agg(F.sum(F.when(F.col("is_gone"), F.col("n"))).alias("gone"), F.sum(F.when(~F.col("is_gone"), F.col("n"))).alias("stayed"),
                      F.sum(F.col("n") * F.col("years")).alias("years")).first()
    if not seen.gone or not seen.stayed:
        return None
    weights = np.zeros(len(features(codes)))
    weights[0] = np.log(seen.gone / seen.years)
    loss, first, second = _slope(counts, codes, weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(second, first)
        if np.abs(step).max() < SMALLEST_STEP:
            break
        # Half the step until the sum no longer rises; rounding errors don't count as a rise.
        while True:
            new = _slope(counts, codes, weights - step)
            if new[0] <= loss + 1e-12 * abs(loss) or np.abs(step).max() < SMALLEST_STEP:
                break
            step = step / 2
        weights, (loss, first, second) = weights - step, new
    return ExitModel(codes, weights)
