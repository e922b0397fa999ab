"""Hospital burden of road injuries: what land-transport admissions cost and how many end in death.

The silver admission table keeps the cost columns (``val_tot``, ``val_uti``) and the outcome
(``def_morte``) of every admission; this report sums them per municipality and processing year.
Costs are added as exact decimals (they are amounts in cents) so that totals do not depend on the order
in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.functions.arithmetic import percent_ratio, safe_ratio
from roadhealth.functions.keys import drop_check_digit, to_text
from roadhealth.operators.joins import bounded_broadcast
from roadhealth.sources.files import tag_files

_MONEY = "decimal(20,2)"


def admission_costs_by_age(admissions: DataFrame) -> DataFrame:
    """Per (uf, ano, def_idade_pub): admissions, total and mean cost, and the band's share of the state's cost.

    The age band is the source's own; admissions without one form a group, so that no cost is lost.
    """
    bands = tag_files(admissions).groupBy(F.col("file_uf").alias("uf"), F.col("ANO_CMPT").alias("ano"), "def_idade_pub").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"),
        F.sum(F.col("val_tot").cast(_MONEY)).alias("total"),
        F.count("val_tot").alias("with_cost"),
    )
    total = F.col("total").cast("double")
    state_total = F.sum("total").over(Window.partitionBy("uf", "ano")).cast("double")
    return bands.select(
        "uf", "ano", "def_idade_pub", "TOTAL_INTERNACOES", total.alias("CUSTO_TOTAL"),
        F.try_divide(total, "with_cost").alias("CUSTO_MEDIO"), F.try_divide(total, state_total).alias("PERCENTUAL_CUSTO"),
    )


def casualty_hotspots(accidents: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per (UF, codigo_ibge) casualties per 100 inhabitants over all years, and the rank within the state.

    A year counts when both sources know its casualties and population; rows delivered twice count once,
    and equal rates share a rank.
    """
    keys = ["codigo_ibge", "ano"]
    casualties = accidents.dropDuplicates(keys).select(*keys, "UF", (F.col("total_mortes") + F.col("total_feridos")).alias("casualties"))
    people = fleet.dropDuplicates(keys).select(*keys, "Populacao")
    rates = (
        casualties.join(people, keys).dropna(subset=["casualties", "Populacao"])
        .groupBy("UF", "codigo_ibge")
        .agg(F.count(F.lit(1)).alias("n_anos"), F.sum("casualties").alias("TOTAL_DE_ACIDENTES"), F.sum("Populacao").alias("people"))
        .withColumn("TAXA_ACIDENTES_POPULACAO", F.try_divide("TOTAL_DE_ACIDENTES", "people") * 100)
    )
    place = F.rank().over(Window.partitionBy("UF").orderBy(F.desc_nulls_last("TAXA_ACIDENTES_POPULACAO")))
    return rates.select(
        "UF", "codigo_ibge", "n_anos", "TOTAL_DE_ACIDENTES", "TAXA_ACIDENTES_POPULACAO",
        F.when(F.col("TAXA_ACIDENTES_POPULACAO").isNotNull(), place).cast("long").alias("posicao"),
    )


def admission_costs(admissions: DataFrame) -> DataFrame:
    """Per (cod_sih, ano, int_MUNNOME), null keys dropped: admissions, total, mean and intensive-care
    cost, in-hospital deaths and deaths per 100 admissions.

    ``CUSTO_MEDIO`` is the total cost over the admissions with a known cost. Partial aggregates are
    combined inside each task before the shuffle, so a municipality with a large share of admissions
    costs no more shuffle than any other.
    """
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        F.col("ANO_CMPT").alias("ano"),
        "int_MUNNOME",
        F.col("val_tot").cast(_MONEY).alias("val_tot"),
        F.col("val_uti").cast(_MONEY).alias("val_uti"),
        (F.col("def_morte") == "Sim").alias("died"),
    ).dropna(subset=["cod_sih", "ano", "int_MUNNOME"])
    sums = keyed.groupBy("cod_sih", "ano", "int_MUNNOME").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"),
        F.sum("val_tot").alias("total"),
        F.count("val_tot").alias("with_cost"),
        F.sum("val_uti").alias("icu"),
        F.count_if(F.coalesce(F.col("died"), F.lit(False))).alias("OBITOS"),
    )
    total = F.col("total").cast("double")
    return sums.select(
        "cod_sih",
        "ano",
        "int_MUNNOME",
        "TOTAL_INTERNACOES",
        total.alias("CUSTO_TOTAL"),
        safe_ratio(total, F.col("with_cost")).alias("CUSTO_MEDIO"),
        F.col("icu").cast("double").alias("CUSTO_UTI"),
        F.col("OBITOS").cast("long").alias("OBITOS"),
        percent_ratio(F.col("OBITOS"), F.col("TOTAL_INTERNACOES")).alias("TAXA_OBITOS"),
    )


def admission_length_of_stay(admissions: DataFrame, long_stay_days: int = 7) -> DataFrame:
    """Days in hospital of land-transport admissions per (cod_sih, ano, int_MUNNOME).

    A stay is the number of days from admission (``DT_INTER``) to discharge (``DT_SAIDA``), both
    ``yyyyMMdd`` text; a stay with an unreadable date or ending before it starts is unknown.
    ``PERMANENCIA_MEDIA`` is the mean known stay; ``TAXA_LONGAS`` the share of known stays longer than
    ``long_stay_days``, in percent.
    """
    start = F.try_to_date(F.col("DT_INTER"), "yyyyMMdd")
    end = F.try_to_date(F.col("DT_SAIDA"), "yyyyMMdd")
    days = F.datediff(end, start)
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        F.col("ANO_CMPT").alias("ano"),
        "int_MUNNOME",
        F.when(days >= 0, days).cast("long").alias("stay"),
    ).dropna(subset=["cod_sih", "ano", "int_MUNNOME"])
    sums = keyed.groupBy("cod_sih", "ano", "int_MUNNOME").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"),
        F.count("stay").alias("known"),
        F.sum("stay").alias("DIAS_TOTAL"),
        F.count_if(F.col("stay") > long_stay_days).alias("LONGAS"),
    )
    return sums.select(
        "cod_sih",
        "ano",
        "int_MUNNOME",
        "TOTAL_INTERNACOES",
        F.col("DIAS_TOTAL").cast("long").alias("DIAS_TOTAL"),
        safe_ratio(F.col("DIAS_TOTAL"), F.col("known")).alias("PERMANENCIA_MEDIA"),
        F.col("LONGAS").cast("long").alias("LONGAS"),
        percent_ratio(F.col("LONGAS"), F.col("known")).alias("TAXA_LONGAS"),
    )


def admissions_by_age_sex(admissions: DataFrame) -> DataFrame:
    """Land-transport admissions per municipality, year, age band and sex, with their share.

    Sex is the recorded value trimmed and upper-cased, so that 'Feminino', 'FEMININO ' and 'feminino'
    fall together. Admissions with an unknown age band or sex form their own (null) group, so the
    shares of a municipality-year add up to 100. ``PARTICIPACAO`` is the group's share of the
    municipality-year's admissions, in percent; the total comes from a window over the aggregated
    groups, partitioned by municipality and year.
    """
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        F.col("ANO_CMPT").alias("ano"),
        F.col("def_idade_pub").alias("faixa_etaria"),
        F.upper(F.trim(F.col("def_sexo"))).alias("sexo"),
    ).dropna(subset=["cod_sih", "ano"])
    counts = keyed.groupBy("cod_sih", "ano", "faixa_etaria", "sexo").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES")
    )
    total = F.sum("TOTAL_INTERNACOES").over(Window.partitionBy("cod_sih", "ano"))
    return counts.withColumn("PARTICIPACAO", percent_ratio(F.col("TOTAL_INTERNACOES"), total))


def state_admission_rates(
    admissions: DataFrame, fleet: DataFrame, max_rows: int = 5_000_000
) -> DataFrame:
    """Land-transport admissions per 100,000 inhabitants per state and year.

    A municipality's state and population come from the fleet table (one row per code and year). The
    population of a state-year is the sum over its municipalities with a known population; the
    admissions of a state-year are those of the same municipality-years, so every counted admission has
    its population in the denominator. One row per state-year of the fleet table with a known population;
    ``TOTAL_INTERNACOES`` is 0 where no admission was counted. Admissions are counted per municipality
    and year before they meet the fleet table, which is broadcast after a size check.
    """
    places = (
        fleet.where(F.col("codigo_ibge").isNotNull() & F.col("ano").isNotNull())
        .dropDuplicates(["codigo_ibge", "ano"])
        .where(F.col("UF").isNotNull() & F.col("Populacao").isNotNull())
        .select(
            drop_check_digit(F.col("codigo_ibge")).alias("cod_sih"),
            "ano",
            F.col("UF").alias("uf"),
            "Populacao",
        )
    )
    population = places.groupBy("uf", "ano").agg(F.sum("Populacao").alias("POPULACAO"))
    counted = (
        admissions.select(to_text(F.col("int_MUNCOD")).alias("cod_sih"), F.col("ANO_CMPT").alias("ano"))
        .where(F.col("cod_sih").isNotNull() & F.col("ano").isNotNull())
        .groupBy("cod_sih", "ano")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_state = (
        counted.join(bounded_broadcast(places.select("cod_sih", "ano", "uf"), max_rows), ["cod_sih", "ano"])
        .groupBy("uf", "ano")
        .agg(F.sum("n").alias("n"))
    )
    out = population.join(per_state, ["uf", "ano"], "left")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "uf",
        "ano",
        total.alias("TOTAL_INTERNACOES"),
        F.col("POPULACAO").cast("long").alias("POPULACAO"),
        (safe_ratio(total, F.col("POPULACAO")) * F.lit(100_000.0)).alias("TAXA_100K"),
    )


# ICD-10 V20-V29: motorcycle rider injured in a transport accident.
MOTORCYCLIST_PREFIX = "V2"


def motorcycle_share_vs_motorcyclist_admissions(
    admissions: DataFrame, fleet: DataFrame, max_rows: int = 5_000_000
) -> DataFrame:
    """Share of motorcyclists among land-transport admissions beside the share of motorcycles in the fleet.

    Per (cod_sih, ano) of the admissions: ``TOTAL_INTERNACOES``, ``INTERNACOES_MOTOCICLISTAS`` (secondary
    diagnosis V20-V29), ``TAXA_MOTOCICLISTAS`` (their percentage) and ``TAXA_MOTOCICLETAS_FROTA``, the
    percentage of motorcycles in the municipality's fleet that year (null without a fleet row with both
    figures). Admissions are counted before the join; the fleet side is broadcast after a size check.
    """
    counted = (
        admissions.select(
            to_text(F.col("int_MUNCOD")).alias("cod_sih"),
            F.col("ANO_CMPT").alias("ano"),
            F.coalesce(F.col("DIAGSEC1").startswith(MOTORCYCLIST_PREFIX), F.lit(False)).alias("moto"),
        )
        .where(F.col("cod_sih").isNotNull() & F.col("ano").isNotNull())
        .groupBy("cod_sih", "ano")
        .agg(F.count(F.lit(1)).alias("TOTAL_INTERNACOES"), F.count_if("moto").alias("INTERNACOES_MOTOCICLISTAS"))
    )
    vehicles = (
        fleet.where(F.col("codigo_ibge").isNotNull() & F.col("ano").isNotNull())
        .dropDuplicates(["codigo_ibge", "ano"])
        .where(F.col("MOTOCICLETA").isNotNull() & F.col("TOTAL_VEICULOS").isNotNull())
        .groupBy(drop_check_digit(F.col("codigo_ibge")).alias("cod_sih"), "ano")
        .agg(F.sum("MOTOCICLETA").alias("motos"), F.sum("TOTAL_VEICULOS").alias("vehicles"))
    )
    out = counted.join(bounded_broadcast(vehicles, max_rows), ["cod_sih", "ano"], "left")
    return out.select(
        "cod_sih",
        "ano",
        "TOTAL_INTERNACOES",
        F.col("INTERNACOES_MOTOCICLISTAS").cast("long").alias("INTERNACOES_MOTOCICLISTAS"),
        percent_ratio(F.col("INTERNACOES_MOTOCICLISTAS"), F.col("TOTAL_INTERNACOES")).alias("TAXA_MOTOCICLISTAS"),
        percent_ratio(F.col("motos"), F.col("vehicles")).alias("TAXA_MOTOCICLETAS_FROTA"),
    )


def admissions_by_admission_type(admissions: DataFrame) -> DataFrame:
    """Land-transport admissions per municipality, year and admission character (urgent, elective, ...).

    Per (cod_sih, ano, carater_internacao): ``TOTAL_INTERNACOES``, in-hospital deaths ``OBITOS`` and
    ``PARTICIPACAO``, the character's share of the municipality-year's admissions in percent (an
    unknown character is its own null group, so shares add up to 100).
    """
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        F.col("ANO_CMPT").alias("ano"),
        F.col("def_car_int").alias("carater_internacao"),
        F.coalesce(F.col("def_morte") == "Sim", F.lit(False)).alias("died"),
    ).dropna(subset=["cod_sih", "ano"])
    counts = keyed.groupBy("cod_sih", "ano", "carater_internacao").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"), F.count_if("died").cast("long").alias("OBITOS")
    )
    total = F.sum("TOTAL_INTERNACOES").over(Window.partitionBy("cod_sih", "ano"))
    return counts.withColumn("PARTICIPACAO", percent_ratio(F.col("TOTAL_INTERNACOES"), total))


def admissions_by_outcome(admissions: DataFrame) -> DataFrame:
    """Land-transport admissions per municipality, year and discharge reason (discharged, moved, died).

    Per (cod_sih, ano, desfecho) where ``desfecho`` is ``def_cobranca``: ``TOTAL_INTERNACOES``,
    ``PERMANENCIA_MEDIA`` (mean known stay in days, as in ``admission_length_of_stay``) and
    ``PARTICIPACAO``, the reason's share of the municipality-year's admissions in percent (an unknown
    reason is its own null group).
    """
    start = F.try_to_date(F.col("DT_INTER"), "yyyyMMdd")
    end = F.try_to_date(F.col("DT_SAIDA"), "yyyyMMdd")
    days = F.datediff(end, start)
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        F.col("ANO_CMPT").alias("ano"),
        F.col("def_cobranca").alias("desfecho"),
        F.when(days >= 0, days).cast("long").alias("stay"),
    ).dropna(subset=["cod_sih", "ano"])
    counts = keyed.groupBy("cod_sih", "ano", "desfecho").agg(
        F.count(F.lit(1)).alias("TOTAL_INTERNACOES"),
        F.sum("stay").alias("days"),
        F.count("stay").alias("known"),
    )
    total = F.sum("TOTAL_INTERNACOES").over(Window.partitionBy("cod_sih", "ano"))
    return counts.select(
        "cod_sih",
        "ano",
        "desfecho",
        "TOTAL_INTERNACOES",
        safe_ratio(F.col("days"), F.col("known")).alias("PERMANENCIA_MEDIA"),
        percent_ratio(F.col("TOTAL_INTERNACOES"), total).alias("PARTICIPACAO"),
    )
