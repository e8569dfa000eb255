"""Mixing documents to target shares of several marginals, by iterative proportional fitting.

Everything here is a DataFrame operation: no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from orbis.llm.common import saved, unit_hash


def words_of(text: str) -> Column:
    """The lower-case words of a text; none for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def dominant_word_topic(words: Column, n_topics: int = 8, min_letters: int = 6) -> Column:
    """Topic number of the long word that a document repeats most, ties to the first in order; -1 without one.

    Documents on one subject repeat its terms, so their topics agree without a
    trained model or a list of subjects.
    """
    longer = F.sort_array(F.filter(words, lambda w: F.length(w) >= min_letters))
    start = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit("").alias("top"), F.lit(0).alias("top_n"))

    def count(state: Column, word: Column) -> Column:
        n = F.when(word == state["word"], state["n"] + 1).otherwise(1)
        more = n > state["top_n"]
        return F.struct(word.alias("word"), n.alias("n"), F.when(more, word).otherwise(state["top"]).alias("top"),
                        F.when(more, n).otherwise(state["top_n"]).alias("top_n"))

    top = F.aggregate(longer, start, count, lambda s: s["top"])
    return F.when(top == "", -1).otherwise(F.pmod(F.xxhash64(top), F.lit(n_topics))).cast("int")


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares in proportion to each value's present tokens to the ``power``: (value, share).

    1 keeps the present mix, 0 gives every value the same share.
    """
    held = cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > 0)
    part = F.pow("tokens", F.lit(power))
    total = held.agg(F.sum(part).alias("n")).first()["n"]
    return saved(held.select(F.col(column).alias("value"), (part / F.lit(total)).alias("share")), "target-shares")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 2e-3, max_sweeps: int = 30) -> DataFrame:
    """``cells`` (marginal columns, tokens) with ``weight``: tokens scaled until every marginal has its target share.

    A cell's weight is its tokens times one factor for each of its marginal
    values.  Each sweep refits the factors of one marginal after the other.  It
    ends when a whole sweep found no share off by more than ``tolerance``, or
    after ``max_sweeps`` when the targets contradict each other.  Values
    without a target keep the factor 1; null is a value like any other.
    """
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("n")).first()["n"]
    factors: dict[str, DataFrame] = {}

    def weighted() -> DataFrame:
        weights = cells.withColumn("weight", F.col("tokens").cast("double"))
        for column, fitted in factors.items():
            weights = weights.join(fitted, weights[column].eqNullSafe(fitted["value"]), "left") \
                .select(*cells.columns, (F.col("weight") * F.coalesce("factor", F.lit(1.0))).alias("weight"))
        return weights

    for _ in range(max_sweeps if total else 0):
        for column, target in targets.items():
            held = weighted().groupBy(column).agg(F.sum("weight").alias("held")).where(F.col("held") > 0)
            fitted = held.join(target, held[column].eqNullSafe(target["value"])) \
                .select("value", (F.col("share") * total / F.col("held")).alias("factor"),
                        F.abs(F.col("held") / total - F.col("share")).alias("gap"))
            if column in factors:
                earlier = factors[column].select(F.col("value").alias("_value"), F.col("factor").alias("_factor"))
                fitted = fitted.join(earlier, F.col("value").eqNullSafe(F.col("_value"))) \
                    .select("value", (F.col("factor") * F.col("_factor")).alias("factor"), "gap")
            factors[column] = saved(fitted, "fitted-factors")
        gaps = reduce(DataFrame.union, [x.select("gap") for x in factors.values()])
        if (gaps.agg(F.max("gap").alias("gap")).first()["gap"] or 0) <= tolerance:
            break
    return saved(weighted(), "raked-weights")


def mix(docs: DataFrame, marginals: list[str], keep: float = 0.6, power: float = 0.7,
        targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``, so that the sampled tokens meet the target shares.

    ``docs`` has doc_id, tokens and the marginal columns.  Targets default to
    :func:`tempered_shares`.  A document's probability is in proportion to its
    cell's raked weight per token, calibrated so that the share ``keep`` of all
    tokens is expected; a cell too scarce for its weight is kept whole.  The
    draw depends on doc_id and ``seed`` alone: copies of a row share it, and so
    do rows without an id.  Documents in cells without tokens are kept.
    Existing ``probability`` and ``sampled`` columns are replaced.
    """
    docs = docs.drop("probability", "sampled")
    cells = docs.groupBy(*marginals).agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    cells = saved(cells, "token-cells")
    targets = targets or {c: tempered_shares(cells, c, power) for c in marginals}
    rates = rake(cells, targets).select(*[F.col(c).alias(f"_{c}") for c in marginals], "tokens",
                                        (F.col("weight") / F.nullif("tokens", F.lit(0))).alias("_rate"))
    scale = _scale(rates, keep)
    cell = reduce(Column.__and__, [docs[c].eqNullSafe(rates[f"_{c}"]) for c in marginals])
    probability = F.coalesce(F.least(F.col("_rate") * scale, F.lit(1.0)), F.lit(1.0))
    return docs.join(rates.drop("tokens"), cell, "left") \
        .select(*[docs[c] for c in docs.columns], probability.alias("probability")) \
        .withColumn("sampled", unit_hash(F.col("doc_id"), F.lit(seed)) < F.col("probability"))


def _scale(rates: DataFrame, keep: float, steps: int = 200) -> float:
    """The factor on the rates at which the share ``keep`` of all tokens is expected, on a grid of 2 % steps."""
    grid = [keep * 1.02**i for i in range(steps)]
    total = F.sum("tokens")
    shares = [(F.sum(F.col("tokens") * F.least(F.col("_rate") * x, F.lit(1.0))) / total).alias(f"s{i}")
              for i, x in enumerate(grid)]
    found = rates.agg(*shares).first()
    return next((x for x, share in zip(grid, found) if share is not None and share >= keep), grid[-1])
