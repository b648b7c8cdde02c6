"""Calibrate a filter's strictness with a statistical guarantee on its false rejection rate ("Learn then Test").

Strictness levels are nested: each rejects a superset of what the previous one does. For every stratum and level, the
null hypothesis "the false rejection rate exceeds the tolerance" is tested on a labelled holdout with an exact binomial
test. The family-wise error rate is controlled in two ways: a Bonferroni correction across strata, and fixed-sequence
testing of the levels within a stratum, which stops at the first failure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)


@dataclass(frozen=True)
class RiskLimit:
    """With probability 1 - ``error_chance``, no stratum's false rejection rate exceeds ``false_rejection``.

    This assumes the good holdout documents are a random sample of the stratum's good documents. The ``max_strata``
    largest strata with at least ``min_good`` of them are calibrated individually. All others, and the null stratum,
    use a fallback level. It is certified on all labelled documents, so its guarantee covers the corpus as a whole and
    not each stratum that uses it.
    """

    false_rejection: float = 0.05
    error_chance: float = 0.05
    min_good: int = 150
    max_strata: int = 1_000

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.error_chance < 0.5):
            raise ValueError("need 0 < false_rejection < 1 and 0 < error_chance < 0.5")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= ``successes``) for a binomial X. Terms are tracked in log space, as the first ones underflow."""
    log_p0 = trials * math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.log_term + log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        return struct(
            log_term.alias("log_term"), (acc.total + exp(log_term)).alias("total")
        )

    initial = struct(log_p0.alias("log_term"), exp(log_p0).alias("total")).cast(
        "struct<log_term:double,total:double>"
    )
    cdf = aggregate(sequence(lit(1), successes), initial, add_term).total
    return least(lit(1.0), when(successes == 0, exp(log_p0)).otherwise(cdf))


def certify_levels(
    label_counts: DataFrame, n_levels: int, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Test every level per stratum, and on all documents pooled for the fallback, whose ``stratum`` is null.

    ``label_counts`` holds the ``good`` and ``bad`` holdout counts by ``stratum`` and ``rejected_from``, the first level
    that rejects the documents (null if none does). The result has at most ``n_levels`` * (``max_strata`` + 1) rows.
    """
    sizes = (
        label_counts.filter(isnotnull("stratum"))
        .groupBy("stratum")
        .agg(F.sum("good").alias("size"))
    )
    top_strata = (
        sizes.filter(col("size") >= limit.min_good)
        .orderBy(desc("size"), "stratum")
        .limit(limit.max_strata)
    )
    with_sizes = label_counts.join(top_strata, "stratum", "left")
    samples = with_sizes.filter(isnotnull("size")).union(
        with_sizes.withColumn("stratum", lit(None))
    )
    is_rejected = coalesce(col("rejected_from") <= col("level"), lit(False)).cast("int")
    by_level = samples.withColumn(
        "level", explode(sequence(lit(1), lit(n_levels)))
    ).groupBy("stratum", "level")
    n_fallback_good = col("good") * isnull("size").cast("int")
    outcomes = by_level.agg(
        F.sum("good").alias("good"),
        F.sum(col("good") * is_rejected).alias("good_rejected"),
        F.sum(col("bad") * (1 - is_rejected)).alias("bad_kept"),
        F.sum(n_fallback_good).alias("falling_back"),
        F.sum(n_fallback_good * is_rejected).alias("lost"),
    )
    tested = outcomes.withColumn(
        "p_value",
        binomial_cdf(col("good_rejected"), col("good"), limit.false_rejection),
    )
    n_strata = count("*").over(Window.partitionBy("level"))
    running_max_p = F.max("p_value").over(
        Window.partitionBy("stratum").orderBy("level")
    )
    # Large strata can dominate the pooled test, so rule out levels that the fallback strata's labels prove too strict.
    lower_tail = binomial_cdf(
        col("lost") - 1, col("falling_back"), limit.false_rejection
    )
    is_too_strict = when(
        col("lost") > 0, 1 - lower_tail < limit.error_chance / n_strata
    ).otherwise(False)
    is_certified = (running_max_p <= limit.error_chance / n_strata) & ~is_too_strict
    return tested.withColumn("certified", is_certified).drop("falling_back", "lost")


def choose_levels(test_results: DataFrame) -> dict[str | None, int]:
    """Return each stratum's certified level with the fewest holdout errors (the mildest on ties), or 0 if none.

    The guarantee holds for all certified levels simultaneously, so selecting one with the same labels preserves it.
    """
    sort_key = struct((col("good_rejected") + col("bad_kept")).alias("errors"), "level")
    best_level = coalesce(F.min(when(col("certified"), sort_key)).level, lit(0))
    return dict(test_results.groupBy("stratum").agg(best_level).collect())
