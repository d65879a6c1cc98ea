"""Sample documents so that their tokens meet target shares per source, language and topic.

Raking finds one factor per source, language and topic such that the weighted
tokens meet all targets at once: it scales one set of shares after another to
its target until nothing moves.  A document's weight is the product of its
three factors, and it is sampled with a probability in proportion to it, up to
one.

A null attribute is a value of its own, and every value has its own factor.  The
weights are a table with a row per combination of values, which documents join.
A small table is raked in memory, a larger one by Spark.  Null and empty texts have no tokens and get
their attributes' weight.  Rows that repeat id and text share one draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.stored import Steps, stored

# Combinations of values that are raked in memory; more are raked by Spark.
LOCAL_CELLS = 100_000
TEMPERATURE = 0.7
SHARE = 0.6
MISSING = "(none)"


def count_tokens(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 500,
         tolerance: float = 1e-10) -> list[np.ndarray]:
    """Factors per attribute value such that weighted tokens meet every target share.

    ``cells`` has one row per combination and one column per attribute, holding
    value numbers.  A value without tokens keeps the factor 1.
    """
    factors = [np.ones(len(target)) for target in targets]
    whole = tokens.sum()
    for _ in range(rounds):
        moved = 0.0
        for j, target in enumerate(targets):
            weight = tokens * np.prod([f[cells[:, i]] for i, f in enumerate(factors)], axis=0)
            now = np.bincount(cells[:, j], weight, len(target))
            scale = np.divide(target * whole, now, out=np.ones(len(target)), where=now > 0)
            factors[j] = factors[j] * scale
            moved = max(moved, float(np.abs(scale - 1).max(initial=0)))
        if moved < tolerance:
            break
    return factors


def rake_table(cells: DataFrame, goals: list[str], rounds: int = 500, tolerance: float = 1e-10) -> DataFrame:
    """``rake`` for any number of cells, whose column ``weight`` is the product of their factors.

    Column ``value<i>`` holds attribute i, and ``goals[i]`` its target tokens.
    Cells are only read; a step writes one factor per value of an attribute.
    """
    places = range(len(goals))
    steps = [Steps() for _ in places]
    factors = [cells.select(f"value{i}").distinct().withColumn(f"factor{i}", F.lit(1.0)) for i in places]

    def weighted() -> DataFrame:
        joined, weight = cells, F.lit(1.0)
        for i in places:
            joined, weight = joined.join(factors[i], f"value{i}"), weight * F.col(f"factor{i}")
        return joined.withColumn("weight", weight)

    for _ in range(rounds):
        moved = 0.0
        for i, goal in enumerate(goals):
            now = F.sum(F.col("tokens") * F.col("weight"))
            scale = F.when(now > 0, F.first(goal) / now).otherwise(1.0)
            made = steps[i].next(weighted().groupBy(f"value{i}").agg(
                (F.first(f"factor{i}") * scale).alias(f"factor{i}"), F.abs(scale - 1).alias("moved")))
            moved = max(moved, made.agg(F.max("moved")).first()[0] or 0.0)
            factors[i] = made.drop("moved")
        if moved < tolerance:
            break
    return weighted()


def _scale(cells: DataFrame, wanted: float) -> float:
    """The scale at which weights capped at one sample ``wanted`` tokens.

    Each pass caps the cells that the last scale made too heavy, which raises it.
    """
    scale = 0.0
    while True:
        full = F.col("weight") * scale >= 1
        capped, rest = cells.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("tokens") * F.col("weight")))).first()
        found = (wanted - capped) / rest if rest else scale
        if found <= scale * (1 + 1e-12):
            return scale
        scale = found


def _value(attribute: Column) -> Column:
    return F.coalesce(attribute.cast("string"), F.lit(MISSING))


def mixture_weights(documents: DataFrame, attributes: dict[str, Column],
                    targets: dict[str, dict[str, float]] | None = None,
                    text_column: str = "text", share: float = SHARE) -> DataFrame:
    """``weight`` and ``probability`` of each combination of values ``value0``, ``value1`` and so on.

    ``attributes`` names the expressions to balance.  ``targets`` gives shares
    of tokens per value; an attribute without targets gets its tempered shares,
    flattened by a power below one, which lifts small values.
    Values that hold no tokens lose their share to the others.  ``share`` is
    the share of all tokens to sample; rows too heavy for it are always taken.
    """
    spark, targets = documents.sparkSession, targets or {}
    values = [f"value{i}" for i in range(len(attributes))]
    goals = [f"goal{i}" for i in range(len(attributes))]
    cells = stored(documents.select(*[_value(c).alias(v) for v, c in zip(values, attributes.values())],
                                    count_tokens(F.col(text_column)).alias("tokens"))
                   .groupBy(*values).agg(F.sum("tokens").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    aimed = cells
    for name, value, goal in zip(attributes, values, goals):
        held = cells.groupBy(value).agg(F.sum("tokens").cast("double").alias("held"))
        wanted = F.pow("held", F.lit(TEMPERATURE))
        if targets.get(name):
            given = F.create_map(*[F.lit(x) for pair in targets[name].items() for x in pair])
            wanted = F.coalesce(F.element_at(given, F.col(value)), F.lit(0.0)).cast("double")
        held = held.withColumn("wanted", F.when(F.col("held") > 0, wanted).otherwise(0.0))
        whole = held.agg(F.sum("wanted")).first()[0]
        aimed = aimed.join(held.select(
            value, (F.col("wanted") * (total / whole) if whole else F.col("held")).alias(goal)), value)
    aimed = stored(aimed)

    if aimed.count() <= LOCAL_CELLS:
        table = aimed.toPandas()
        places, shares = np.zeros((len(table), len(values)), dtype=int), []
        for i, (value, goal) in enumerate(zip(values, goals)):
            places[:, i] = pd.factorize(table[value])[0]
            shares.append(table.drop_duplicates(value)[goal].to_numpy(dtype=float) / max(total, 1))
        factors = rake(places, table["tokens"].to_numpy(dtype=float), shares)
        table["weight"] = np.prod([f[places[:, i]] for i, f in enumerate(factors)], axis=0)
        weighted = spark.createDataFrame(table[[*values, "tokens", "weight"]], ", ".join(
            [f"{v} string" for v in values] + ["tokens long", "weight double"]))
    else:
        weighted = rake_table(aimed, goals)
    weighted = stored(weighted.select(*values, "tokens", "weight"))
    scale = _scale(weighted, share * total)
    return weighted.select(*values, "weight", F.least(F.lit(1.0), F.col("weight") * scale).alias("probability"))


def _draw(id_column: str, text_column: str, seed: int) -> Column:
    # 53 bits of a hash make an even draw from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 11)
    return draw / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, attributes: dict[str, Column],
                targets: dict[str, dict[str, float]] | None = None, id_column: str = "doc_id",
                text_column: str = "text", share: float = SHARE, seed: int = 17) -> DataFrame:
    """Attributes, tokens, weight, probability and draw of each row."""
    weights = mixture_weights(documents, attributes, targets, text_column, share)
    values = [f"value{i}" for i in range(len(attributes))]
    rows = documents.select(
        F.col(id_column).alias("doc_id"), *[_value(c).alias(v) for v, c in zip(values, attributes.values())],
        count_tokens(F.col(text_column)).alias("n_tokens"), _draw(id_column, text_column, seed).alias("draw"))
    return rows.join(weights, values).select(
        "doc_id", *[F.col(v).alias(n) for v, n in zip(values, attributes)], "n_tokens", "weight", "probability",
        (F.col("draw") < F.col("probability")).alias("sampled"))


def sample_mixture(documents: DataFrame, attributes: dict[str, Column],
                   targets: dict[str, dict[str, float]] | None = None, id_column: str = "doc_id",
                   text_column: str = "text", share: float = SHARE, seed: int = 17) -> DataFrame:
    """The sampled rows with all their columns; texts are shuffled only if the weights are too many to broadcast."""
    weights = mixture_weights(documents, attributes, targets, text_column, share)
    row = F.struct(*documents.columns).alias("row")
    values = [f"value{i}" for i in range(len(attributes))]
    rows = documents.select(row, *[_value(c).alias(v) for v, c in zip(values, attributes.values())],
                            _draw(id_column, text_column, seed).alias("draw"))
    return rows.join(weights, values).where(F.col("draw") < F.col("probability")).select("row.*")
