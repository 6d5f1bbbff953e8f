"""Mixing sources to target weights by repeating and thinning out whole documents.

A source's rate is its target divided by its words. A document is taken
floor(rate) times, and once more with a probability equal to the rate's fraction,
drawn from a hash of its key and a seed. Few or very unequal documents can leave a
draw far from the target, so several seeds are drawn for each source in one
aggregate, and the one whose words come nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import column, stored

#: Seeds tried for each source.
SEEDS = 16


def measure_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Columns ``key``, ``source`` and ``size``, the number of words in the whole text (0 if null), as a stored table."""
    size = F.coalesce(F.regexp_count(column(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return stored(docs.select(column(key).alias("key"), column(source).alias("source"), size.alias("size")), "mixing")


def share_by_weight(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Add ``target``: shares of ``total`` by ``weight``, none above ``most`` times its source's size.

    What a source can't take goes to the others by their weights, so all sources
    below their limit end at the same multiple of their weight, the level. Sources
    fill up in the order of limit over weight. The level is what the full ones leave,
    over the weights of the rest; seen from any later source it would be lower.
    """
    limit = F.col("source_size") * F.lit(most)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level)
    shared = F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit, shared * F.col("weight"))).drop("level")


def copies(rate: Column, seed: Column, key: Column) -> Column:
    """How often the mix takes a document: floor(rate), and once more by a draw of the seed."""
    draw = F.pmod(F.xxhash64(seed, key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mixture(measured: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how each source is repeated: one stored row per source.

    ``measured`` comes from ``measure_documents``; ``weights`` has ``source`` and a
    positive ``weight``. The mix has ``share`` times all words, as far as no source
    passes ``most`` times its own. Returns ``source``, ``source_size``, ``target``,
    ``rate`` and ``seed``. A null source is a source like any other; one without
    words has target and rate 0. Documents with the same key share their draw.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = stored(share_by_weight(weighed, total, most).withColumn("rate", rate).drop("weight"), "mixing")

    drawn = measured.alias("d").join(planned.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    taken = [F.sum(copies(F.col("p.rate"), F.lit(seed), F.col("d.key")) * F.col("d.size")) for seed in range(SEEDS)]
    misses = [F.struct(F.abs(t - F.first("p.target")).alias("miss"), F.lit(seed).alias("seed")) for seed, t in enumerate(taken)]
    best = drawn.groupBy("p.source").agg(F.array_min(F.array(*misses))["seed"].alias("seed"))
    joined = planned.alias("p").join(best.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")))
    return stored(joined.select("p.*", "b.seed"), "mixing")


def mix_documents(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix: each as often as planned, in its own columns.

    Documents whose source isn't in the plan are left out. The plan is a small stored
    table, so that Spark sends it to the documents instead of shuffling their texts.
    """
    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column(source).alias("of"), column(key).alias("key"))
    joined = packed.join(plan, F.col("of").eqNullSafe(F.col("source")))
    times = copies(F.col("rate"), F.col("seed"), F.col("key"))
    return joined.select("row", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("row.*")
