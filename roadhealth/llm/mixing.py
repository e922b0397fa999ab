"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate ``prior * exp(dual of its source)``, at most ``cap``: of all rates that meet the
sources' targets, those closest to the priors. Newton steps on the dual find the exponents; rates are then
rounded to whole copies, so that no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.llm.ordering import with_positions
from roadhealth.workspace import materialize

#: Buckets of the rounding order per source; only the one where the target is met is sorted.
_BUCKETS = 4096
_NEWTON_STEPS = 50
_TOLERANCE = 1e-9


def cyclic_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``(source, source_size, target)`` for weights that repeat over the sources in code-point order.

    The targets share ``share`` times the total size; one stops at ``cap`` times its source's size and its
    excess goes to the others by weight. A null source comes last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(sources, [F.col("source").asc_nulls_last()], "rank")
    weighted = materialize(
        ranked.select(
            "source", "source_size", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights)).cast("int")).alias("weight")
        ),
        "sources",
    )
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, full = cap * F.col("source_size"), 0.0, -1
    while True:
        above = F.col("weight") * level > limit
        capped, fixed, free = weighted.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))
        ).first()
        if capped == full or not free:
            return weighted.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))
        level, full = (total - fixed) / free, capped


def _duals(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with the exponent that makes each source's rates meet its target.

    Documents of one source and prior share their rate, so the steps run on their summed sizes.
    """
    masses = materialize(
        sizes.groupBy("source", "prior").agg(F.sum("size").alias("mass")).withColumnRenamed("source", "of"), "masses"
    )
    duals = targets.withColumn("dual", F.lit(0.0))
    for _ in range(_NEWTON_STEPS):
        rate = F.col("prior") * F.exp("dual")
        state = materialize(
            duals.join(masses, F.col("of").eqNullSafe(F.col("source")))
            .groupBy("source", "source_size", "target", "dual")
            .agg(
                F.sum(F.col("mass") * F.least(rate, F.lit(cap))).alias("reached"),
                F.sum(F.when(rate < cap, F.col("mass") * rate).otherwise(0.0)).alias("slope"),
            ),
            "duals",
        )
        off = (F.col("target") > 0) & (F.abs(F.col("reached") - F.col("target")) > _TOLERANCE * F.col("target"))
        moves = off & ((F.col("slope") > 0) | (F.col("reached") > F.col("target")))
        slope = F.when(F.col("slope") > 0, F.col("slope")).otherwise(F.col("reached"))
        step = F.log(F.col("target") / F.col("reached")) * F.col("reached") / slope
        duals = state.select("source", "source_size", "target", F.when(moves, F.col("dual") + step).otherwise(F.col("dual")).alias("dual"))
        if state.filter(moves).isEmpty():
            return duals
    return duals


def mix_to_targets(sizes: DataFrame, targets: DataFrame, cap: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``sizes`` has ``key`` (unique), ``source``, ``size`` and ``prior`` (positive); ``targets`` has ``source``,
    ``source_size`` and ``target``. Returns ``key``, ``size``, ``source_size``, ``target``, ``rate`` and
    ``taken``, a whole number of times the document's size and at most ``cap`` (a whole number) times. What
    rounding leaves of a source's target goes to the document whose size comes closest to it, so a source misses
    its target by less than its best fit. Reruns agree. Documents without words are not taken.
    """
    duals = _duals(sizes, targets, cap).withColumnRenamed("source", "of")
    rate = F.when(F.col("target") > 0, F.least(F.col("prior") * F.exp("dual"), F.lit(cap))).otherwise(0.0)
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / (1 << 40)
    rated = (
        sizes.join(duals, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("rate", rate).drop("of", "dual", "prior")
        .withColumn("whole", F.least(F.floor("rate"), F.lit(int(cap) - 1)))
        .withColumn("late", (1 - (F.col("rate") - F.col("whole"))) - chance)
        .withColumn("bucket", F.floor((F.col("late") + 1) / 2 * _BUCKETS))
    )
    rated = materialize(rated, "rates")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = rated.groupBy("source", "bucket", "target").agg(F.sum("size").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("base"))
    missing = F.round(F.col("target")) - F.sum("base").over(Window.partitionBy("source"))
    edges = (
        buckets.withColumn("missing", missing).withColumn("upto", F.sum("words").over(before))
        .filter(F.col("upto") >= F.col("missing"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.min_by(F.struct("bucket", (F.col("missing") - F.col("upto") + F.col("words")).cast("long").alias("words")), "bucket").alias("edge"))
    )
    placed = rated.join(edges, F.col("of").eqNullSafe(F.col("source")), "left")
    inside = placed.filter(F.col("bucket") == F.col("edge.bucket"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("late", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = inside.withColumn("extra", so_far <= F.col("edge.words"))
    early = F.coalesce(F.col("bucket") < F.col("edge.bucket"), F.lit(True))
    outside = placed.filter(F.col("edge").isNull() | (F.col("bucket") != F.col("edge.bucket"))).withColumn("extra", early)
    copies = F.col("whole") + F.col("extra").cast("int")
    rounded = materialize(
        fits.unionByName(outside).select("key", "source", "size", "source_size", "target", "rate", "extra", copies.alias("copies")), "copies"
    )
    return _fill_up(rounded).select(
        "key", "size", "source_size", "target", "rate", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def _fill_up(rounded: DataFrame) -> DataFrame:
    """One more copy of the document of each source that fills best what is missing from its target."""
    short = rounded.groupBy(F.col("source").alias("of"), "target").agg((F.col("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    left = F.abs(F.col("missing") - F.col("size"))
    best = (
        rounded.filter(~F.col("extra")).join(materialize(short.drop("target"), "missing"), F.col("of").eqNullSafe(F.col("source")))
        .filter((F.col("missing") > 0) & (left < F.col("missing")))
        .groupBy("source").agg(F.min_by("key", F.struct(left, "key")).alias("best"))
    )
    filled = rounded.join(materialize(best.select("best"), "best"), F.col("best") == F.col("key"), "left")
    return filled.withColumn("copies", F.col("copies") + F.col("best").isNotNull().cast("int"))


def repeat_as_taken(documents: DataFrame, taken: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each document, whole and unchanged, as often as ``taken`` says."""
    times = (F.col("taken") / F.col("size")).cast("int").alias("times")
    rows = documents.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    copies = rows.join(taken.filter("taken > 0").select("key", times), "key")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
