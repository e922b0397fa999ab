"""Admissions still to come: recent months completed for late processing, and next year's months.

Both jobs count the admissions once and then work on a grid of states and months, whose size is set by
the parameters and not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.sources.files import tag_files


def admissions_nowcast(admissions: DataFrame, first_year: int = 2015, last_year: int = 2021) -> DataFrame:
    """Per (uf, ano, mes) of admission: admissions processed so far and the number expected in the end.

    Hospitals report admissions months late. For each delay the admissions known one month later are compared
    with those known by then, over all months of the state old enough to tell; the growth factors of all
    delays that a month has yet to live through complete its count (the chain-ladder method). Admissions
    without a real month, before ``first_year`` or dated after their processing month are left out.
    """
    last = (last_year - first_year + 1) * 12 - 1

    def month_number(year: Column, month: Column) -> Column:
        return ((year - first_year) * 12 + month - 1).cast("int")

    admitted = month_number(F.col("ano_internacao"), F.col("mes_internacao"))
    counts = (
        tag_files(admissions)
        .where(F.col("mes_internacao").between(1, 12) & F.col("ano_internacao").between(first_year, last_year))
        .select(F.col("file_uf").alias("uf"), admitted.alias("m"), month_number(F.col("file_ano"), F.col("file_mes")).alias("p"))
        .where(F.col("p").between(F.col("m"), last))
        .groupBy("uf", "m", (F.col("p") - F.col("m")).alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each month's known admissions after every delay it has lived through.
    grid = counts.select("uf").distinct().select("uf", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("m"))
    grid = grid.select("uf", "m", F.explode(F.sequence(F.lit(0), last - F.col("m"))).alias("delay"))
    by_delay = Window.partitionBy("uf", "m").orderBy("delay")
    known = (
        grid.join(counts, ["uf", "m", "delay"], "left")
        .withColumn("known", F.coalesce(F.sum("n").over(by_delay), F.lit(0)))
        .withColumn("later", F.lead("known").over(by_delay))
    )
    # One row per state and delay: the month that is that old now, and how much such months still grow.
    now = F.col("later").isNull()
    growth = F.coalesce(F.try_divide(F.sum("later"), F.sum(F.when(~now, F.col("known")))), F.lit(1.0))
    still_to_come = Window.partitionBy("uf").orderBy(F.desc("delay"))
    return (
        known.groupBy("uf", "delay")
        .agg(F.max(F.when(now, F.col("known"))).alias("processadas"), growth.alias("growth"))
        .withColumn("estimadas", F.col("processadas") * F.product("growth").over(still_to_come))
        .select(
            "uf",
            (first_year + F.floor((last - F.col("delay")) / 12)).cast("long").alias("ano"),
            ((last - F.col("delay")) % 12 + 1).cast("long").alias("mes"),
            "processadas",
            "estimadas",
        )
    )


def admissions_forecast(per_month: DataFrame, year: int = 2022, decay: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Per (uf, ano, mes) of ``year``: the admissions expected in the month's file and a 90% range.

    ``per_month`` is ``admissions_per_month`` of the years to learn from; months whose file is absent are
    unknown. A month is expected to hold its state's mean of earlier years, each year weighing ``decay`` times
    the next one, times the month's share of the season, which all states have in common. The same rule is
    applied to every past year from the years before it; its errors there, beyond those of mere chance, set
    the width of the range.
    """
    seen = per_month.where("file_present").select("uf", "ano", "mes", "n_rows")
    weight = F.pow(F.lit(decay), F.col("target") - F.col("ano") - 1)
    # Every month teaches each later year; the level is per state, the season per month.
    lessons = seen.select("*", F.explode(F.sequence(F.col("ano") + 1, F.lit(year).cast("long"))).alias("target")).withColumn("w", weight)
    levels = lessons.groupBy("uf", "target").agg((F.sum(F.col("w") * F.col("n_rows")) / F.sum("w")).alias("level"))
    seasons = (
        lessons.join(levels, ["uf", "target"])
        .groupBy("target", "mes")
        .agg(F.try_divide(F.sum(F.col("w") * F.col("n_rows")), F.sum(F.col("w") * F.col("level"))).alias("season"))
    )
    months = levels.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))).alias("mes"))
    expected = months.join(seasons, ["target", "mes"], "left").select(
        "uf", F.col("target").alias("ano"), "mes", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("previsto")
    )
    # Counts vary by chance as much as their mean; what past errors exceed that by grows with its square.
    error = F.pow(F.col("n_rows") - F.col("previsto"), 2) - F.col("previsto")
    share = F.try_divide(F.sum(error), F.sum(F.pow("previsto", F.lit(2))))
    excess = expected.join(seen, ["uf", "ano", "mes"]).groupBy(F.lit(year).cast("long").alias("ano")).agg(share.alias("excess"))
    p = F.col("previsto")
    # At least one admission more or less: a state without any so far may still get one.
    reach = F.greatest(F.lit(1.0), deviations * F.sqrt(p + F.greatest(F.lit(0.0), "excess") * p * p))
    return (
        expected.where(F.col("ano") == year)
        .join(excess, "ano", "left")
        .select("uf", "ano", "mes", "previsto", F.greatest(F.lit(0.0), p - reach).alias("minimo"), (p + reach).alias("maximo"))
    )
