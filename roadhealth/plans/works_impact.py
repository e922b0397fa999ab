"""Public works and road casualties: what was invested in a year, and how casualties moved after.

For every municipality and year in which public works were finished, the report sets the number of
finished projects and the money invested in them beside the casualties (deaths plus injured) of that
year and of the following year. A project delivered twice counts once: rows of the portfolio that share
a project id are copies of one project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.functions.arithmetic import add_measures, safe_ratio
from roadhealth.functions.keys import drop_check_digit, float_code_to_key, whole_number
from roadhealth.operators.joins import bounded_broadcast

_MAX_ROWS = 5_000_000


def works_investment_vs_casualties(
    works: DataFrame, accidents: DataFrame, max_rows: int = _MAX_ROWS
) -> DataFrame:
    """cod_sih, ano, OBRAS, INVESTIMENTO, ACIDENTES_ANO, ACIDENTES_ANO_SEGUINTE, VARIACAO_ACIDENTES.

    Works with a code and a completion year are counted per (cod_sih, completion year) after keeping one
    row per project; ``INVESTIMENTO`` adds their ``valor_investimento`` as exact cents. Casualties come
    from the accident table, one row per code and year; ``VARIACAO_ACIDENTES`` is the following year's
    casualties over this year's, minus 1 (x/0 is an infinity of its sign, 0/0 null). The casualty table
    has about one row per municipality and year and is broadcast after a size check.
    """
    projects = (
        works.where(F.col("codigo_ibge").isNotNull() & F.col("ano_fim_obra").isNotNull())
        .dropDuplicates(["id_obra"])
        .select(
            float_code_to_key(F.col("codigo_ibge")).alias("cod_sih"),
            whole_number(F.col("ano_fim_obra")).alias("ano"),
            F.col("valor_investimento").cast("decimal(20,2)").alias("valor"),
        )
    )
    done = projects.groupBy("cod_sih", "ano").agg(
        F.count(F.lit(1)).alias("OBRAS"), F.sum("valor").cast("double").alias("INVESTIMENTO")
    )
    casualties = (
        accidents.where(F.col("codigo_ibge").isNotNull() & F.col("ano").isNotNull())
        .dropDuplicates(["codigo_ibge", "ano"])
        .select(
            drop_check_digit(F.col("codigo_ibge")).alias("cod_sih"),
            "ano",
            add_measures(F.col("total_mortes"), F.col("total_feridos")).alias("casualties"),
        )
        .groupBy("cod_sih", "ano")
        .agg(F.sum("casualties").alias("casualties"))
    )
    same = bounded_broadcast(casualties, max_rows)
    following = same.select(
        F.col("cod_sih").alias("n_cod"), (F.col("ano") - 1).alias("n_ano"), F.col("casualties").alias("next")
    )
    out = done.join(same, ["cod_sih", "ano"], "left").join(
        following, (F.col("cod_sih") == F.col("n_cod")) & (F.col("ano") == F.col("n_ano")), "left"
    )
    return out.select(
        "cod_sih",
        "ano",
        "OBRAS",
        "INVESTIMENTO",
        F.col("casualties").alias("ACIDENTES_ANO"),
        F.col("next").alias("ACIDENTES_ANO_SEGUINTE"),
        (safe_ratio(F.col("next"), F.col("casualties")) - F.lit(1.0)).alias("VARIACAO_ACIDENTES"),
    )


def works_effect_on_casualties(works: DataFrame, accidents: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per (codigo_ibge, ano) with finished works: the change of its casualty rate beside a control's.

    The change is the casualties per 100 inhabitants of the next year minus those of the year before. The
    control is the municipality nearest in population the year before that finished no work in these three
    years; the smaller code wins ties. Its columns and ``efeito``, the difference of both changes, are null
    where a year has no such municipality. Rows delivered twice count once.

    Controls are found without pairing municipalities: each year's are sorted by population, and a case looks
    at its two neighbours there. A year holds at most one row per municipality.
    """
    keys = ["codigo_ibge", "ano"]
    people = fleet.dropna(subset=keys).dropDuplicates(keys).where("Populacao > 0").select(*keys, "Populacao")
    casualties = F.col("total_mortes") + F.col("total_feridos")
    rates = (
        accidents.dropna(subset=keys).dropDuplicates(keys).select(*keys, casualties.alias("casualties"))
        .join(people, keys)
        .select(*keys, "Populacao", (F.col("casualties") / F.col("Populacao") * 100).alias("rate"))
        .dropna(subset=["rate"])
    )
    two_years_on = Window.partitionBy("codigo_ibge").orderBy("ano").rangeBetween(2, 2)
    changes = (
        rates.withColumn("variacao", F.max("rate").over(two_years_on) - F.col("rate"))
        .dropna(subset=["variacao"])
        .select("codigo_ibge", (F.col("ano") + 1).alias("ano"), "Populacao", "variacao")
    )
    # Each work counts in its own year and keeps its municipality from being a control a year around it.
    finished = (
        works.dropDuplicates(["id_obra"])
        .select(whole_number(F.col("codigo_ibge")).alias("codigo_ibge"), whole_number(F.col("ano_fim_obra")).alias("fim"))
        .dropna()
        .select("codigo_ibge", "fim", F.explode(F.sequence(F.col("fim") - 1, F.col("fim") + 1)).alias("ano"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("ano") == F.col("fim")).alias("TOTAL_OBRAS"))
    )
    idle = F.col("TOTAL_OBRAS").isNull()
    control = F.struct("Populacao", F.col("codigo_ibge").alias("code"), F.col("variacao").alias("change"))
    ranked = changes.join(finished, keys, "left").where(idle | (F.col("TOTAL_OBRAS") > 0)).withColumn(
        "control", F.when(idle, control)
    )

    def nearest(*order) -> Column:
        """The last control before a row in this order, as (distance, code, change)."""
        found = F.last("control", ignorenulls=True).over(Window.partitionBy("ano").orderBy(*order))
        distance = F.abs(found["Populacao"] - F.col("Populacao"))
        return F.when(found.isNotNull(), F.struct(distance.alias("distance"), found["code"].alias("code"), found["change"].alias("change")))

    # Among controls of equal population the smallest code comes last, and all of them before the cases.
    below = nearest("Populacao", F.desc_nulls_last("control.code"))
    above = nearest(F.desc("Populacao"), F.desc_nulls_last("control.code"))
    return (
        ranked.withColumns({"below": below, "above": above})
        .where(~idle)
        .withColumn("nearest", F.least("below", "above"))
        .select(
            *keys, "TOTAL_OBRAS", "variacao",
            F.col("nearest.code").alias("codigo_controle"), F.col("nearest.change").alias("variacao_controle"),
            (F.col("variacao") - F.col("nearest.change")).alias("efeito"),
        )
    )
