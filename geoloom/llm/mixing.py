"""Mixing sources to target weights by fitting subset sums of exact lengths.

Every source gets a token budget. Whole passes over a source use up most of it;
the rest is a subset-sum problem over document lengths. Only the count of
documents per exact length enters it, so one source's problem stays small
however many documents it has: a proportional share of each length uses up most
of the budget, and a bounded knapsack fits what remains. Documents of a
length are then drawn in a seeded order until the fitted count is reached.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.storage import staged

#: The last so many tokens of a budget are fitted by dynamic programming.
KNAPSACK_TOKENS = 1 << 13
#: Documents of one source and length are spread over so many drawing groups.
DRAW_GROUPS = 1024


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], max_passes: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row a source.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``max_passes`` times its source;
    what is cut off goes to the other sources by weight. That is one water
    level: ``min(limit, level * weight)``, found by visiting the sources in the
    order in which they reach their limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = (sizes
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                .withColumn("limit", F.col("source_size") * max_passes)
                .withColumn("full_at", F.col("limit") / F.col("weight"))
                .withColumn("total", F.sum("source_size").over(everything))
                .withColumn("all_weights", F.sum("weight").over(everything)))
    earlier = (Window.orderBy("full_at", F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / (F.col("all_weights") - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    levels = weighted.withColumn("level", level)
    reached = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                       F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    return (levels.withColumn("level", reached)
            .select("source", "source_size",
                    F.when(F.col("level").isNull(), F.col("limit"))
                    .otherwise(F.least(F.col("limit"), F.col("level") * F.col("weight")))
                    .cast("double").alias("target")))


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sum nears ``budget``.

    The sum never exceeds the budget, and equals it whenever the documents left
    after the proportional share can fill the last KNAPSACK_TOKENS exactly.
    """
    total = sum(s * n for s, n in zip(sizes, counts))
    if budget <= 0 or total == 0:
        return [0] * len(sizes)
    taken = [min(n, n * max(0, budget - KNAPSACK_TOKENS) // total) for n in counts]
    rest = budget - sum(s * k for s, k in zip(sizes, taken))
    longest_first = sorted((i for i, s in enumerate(sizes) if s > 0), key=lambda i: -sizes[i])
    for i in longest_first:
        if rest > KNAPSACK_TOKENS:
            more = min(counts[i] - taken[i], -(-(rest - KNAPSACK_TOKENS) // sizes[i]), rest // sizes[i])
            taken[i] += more
            rest -= more * sizes[i]

    # Bit b of `reached` says that a sum of b can be made. A size with n documents
    # left enters as bundles of 1, 2, 4, ... documents that can form any count up to n.
    reached, within, steps = 1, (1 << (rest + 1)) - 1, []
    for i in longest_first:
        left, bundle = min(counts[i] - taken[i], rest // sizes[i]), 1
        while left > 0 and not reached >> rest & 1:
            bundle = min(bundle, left)
            new = (reached << bundle * sizes[i]) & within & ~reached
            if new:
                steps.append((i, bundle, new))
                reached |= new
            left -= bundle
            bundle *= 2
    at = reached.bit_length() - 1
    for i, bundle, new in reversed(steps):
        if new >> at & 1:
            taken[i] += bundle
            at -= bundle * sizes[i]
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size")
    lengths["extra"] = fit_budget(lengths["size"].tolist(), lengths["n"].tolist(), int(lengths["budget"].iloc[0]))
    return lengths[["source", "size", "extra"]]


def mix_sources(rows: DataFrame, key: list[str], weights: list[int], max_passes: int = 3,
                seed: int = 0, source: str = "source", size: str = "size") -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, how often each enters the mix.

    ``key`` names the columns that identify a row: with ``seed`` they decide the
    order of drawing, so that reruns agree. Rows equal in them are
    interchangeable. A null source is a source of its own; null sizes count as 0
    and such rows follow the whole passes over their source. An empty table gives
    an empty result. Columns of ``rows`` named like the new ones are replaced.
    """
    rows = rows.drop("source_size", "target", "copies")
    own = {c: f"_row_{i}" for i, c in enumerate(rows.columns)}
    keyed = (rows.withColumnsRenamed(own)
             .withColumn("source", F.col(own[source]))
             .withColumn("size", F.coalesce(F.col(own[size]).cast("long"), F.lit(0)))
             .withColumn("draw", F.xxhash64(F.lit(seed), *[F.col(own[c]) for c in key]))
             .withColumn("draw_group", F.pmod("draw", F.lit(DRAW_GROUPS)).cast("int")))
    cells = staged(keyed.groupBy("source", "size", "draw_group").agg(F.count("*").alias("n")), "lengths")

    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = (source_targets(sizes, weights, max_passes)
               .withColumn("passes", F.when(F.col("source_size") == 0, 0).otherwise(
                   F.least(F.lit(max_passes), F.floor(F.col("target") / F.col("source_size")))).cast("int"))
               .withColumn("budget", F.when(F.col("passes") == max_passes, 0).otherwise(
                   F.round(F.col("target") - F.col("passes") * F.col("source_size"))).cast("long")))
    plan = staged(targets, "targets")

    def same(a: DataFrame, b: DataFrame, *names: str) -> Column:
        met = F.lit(True)
        for name in names:
            met = met & a[name].eqNullSafe(b[name])
        return met

    fitted = (lengths.join(plan, same(lengths, plan, "source"))
              .select(lengths["source"], "size", "n", "budget")
              .groupBy("source").applyInPandas(_fit_source, "source string, size long, extra long"))
    earlier = (Window.partitionBy("source", "size").orderBy("draw_group")
               .rowsBetween(Window.unboundedPreceding, -1))
    drawn = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    drawn = (drawn.join(fitted, same(drawn, fitted, "source", "size"))
             .join(plan, same(drawn, plan, "source"))
             .select(drawn["source"], drawn["size"], "draw_group", "source_size", "target", "passes",
                     (F.col("extra") - F.col("before")).alias("wanted")))
    turn = Window.partitionBy(keyed["source"], keyed["size"], keyed["draw_group"]).orderBy("draw")
    return (keyed.join(drawn, same(keyed, drawn, "source", "size", "draw_group"))
            .withColumn("copies", F.col("passes") + (F.row_number().over(turn) <= F.col("wanted")).cast("int"))
            .select(*[F.col(v).alias(c) for c, v in own.items()], "source_size", "target", "copies"))
