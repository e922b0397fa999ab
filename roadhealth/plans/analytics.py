"""Nationwide yearly counts, rates and growth series.

These break the reports into reusable parts and run them over every municipality: admission and works
counts, admission growth, fleet and population growth, motorisation rate, casualty growth, and the
row-level and counted joins of admissions with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.functions.arithmetic import add_measures, percent_ratio, safe_ratio
from roadhealth.functions.files import file_state
from roadhealth.functions.keys import drop_check_digit, float_code_to_key, float_year_to_text, to_text
from roadhealth.operators.aggregates import count_by, sum_by
from roadhealth.operators.joins import bounded_broadcast
from roadhealth.operators.windows import pct_change

_MAX_ROWS = 5_000_000


def admissions_per_municipality_year(admissions: DataFrame) -> DataFrame:
    """cod_sih (the 6-digit code as text), ano, int_MUNNOME and TOTAL_INTERNACOES, null keys dropped.

    ``admissions`` holds selected admission rows with their raw column names.
    """
    keyed = admissions.select(
        to_text(F.col("int_MUNCOD")).alias("cod_sih"), F.col("ANO_CMPT").alias("ano"), "int_MUNNOME"
    )
    return count_by(keyed, ["cod_sih", "ano", "int_MUNNOME"], "TOTAL_INTERNACOES")


def works_finished_per_year(works: DataFrame) -> DataFrame:
    """cod_sih, ano (completion year as text) and TOTAL_OBRAS; unfinished works are not counted."""
    keyed = works.select(
        float_code_to_key(F.col("codigo_ibge")).alias("cod_sih"),
        float_year_to_text(F.col("ano_fim_obra")).alias("ano"),
    )
    return count_by(keyed, ["cod_sih", "ano"], "TOTAL_OBRAS")


def admissions_growth(counts: DataFrame) -> DataFrame:
    """Year-on-year change of TOTAL_INTERNACOES per (cod_sih, int_MUNNOME); a missing year is skipped."""
    return pct_change(
        counts, "TOTAL_INTERNACOES", ["cod_sih", "int_MUNNOME"], ["ano"],
        "PERCENTUAL_AUMENTO_INTERNACOES", carry_forward=False,
    )


def _one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with non-null keys, one per key: rows equal in their keys are copies of each other."""
    return df.dropna(subset=keys).dropDuplicates(keys)


def fleet_growth(fleet: DataFrame) -> DataFrame:
    """Year-on-year change of vehicles and population per municipality, over the last known values."""
    rows = _one_row_per_key(fleet, ["codigo_ibge", "ano"]).select(
        "codigo_ibge", "ano", "municipio", "TOTAL_VEICULOS", "Populacao"
    )
    rows = pct_change(rows, "TOTAL_VEICULOS", ["codigo_ibge"], ["ano"], "vehicles_change")
    return pct_change(rows, "Populacao", ["codigo_ibge"], ["ano"], "population_change")


def motorisation_rate(fleet: DataFrame) -> DataFrame:
    """Vehicles per 100 inhabitants per municipality and year."""
    rows = _one_row_per_key(fleet, ["codigo_ibge", "ano"])
    return rows.select(
        "codigo_ibge",
        "ano",
        "municipio",
        "TOTAL_VEICULOS",
        "Populacao",
        percent_ratio(F.col("TOTAL_VEICULOS"), F.col("Populacao")).alias("TAXA_POPULACAO_VEICULOS"),
    )


def casualty_growth(accidents: DataFrame) -> DataFrame:
    """Casualties, deaths per 100 injured and casualty growth per municipality, from accidents alone."""
    rows = _one_row_per_key(accidents, ["codigo_ibge", "ano"])
    deaths, injured = F.col("total_mortes"), F.col("total_feridos")
    rows = rows.select(
        "codigo_ibge",
        "ano",
        "municipio",
        "total_mortes",
        "total_feridos",
        add_measures(deaths, injured).alias("TOTAL_DE_ACIDENTES"),
        percent_ratio(deaths, injured).alias("TAXA_FERIDOS_MORTES"),
    )
    return pct_change(
        rows, "TOTAL_DE_ACIDENTES", ["codigo_ibge"], ["ano"], "PERCENTUAL_AUMENTO_ACIDENTES"
    )


def _fleet_dimension(fleet: DataFrame) -> DataFrame:
    return fleet.select(
        drop_check_digit(F.col("codigo_ibge")).alias("cod_sih"),
        "ano",
        "TOTAL_VEICULOS",
        "Populacao",
    ).where(F.col("cod_sih").isNotNull() & F.col("ano").isNotNull())


def join_admissions_fleet(
    admissions: DataFrame, fleet: DataFrame, max_rows: int = _MAX_ROWS
) -> DataFrame:
    """Every selected admission paired with every fleet row of its municipality and year.

    The fleet side is broadcast after a size check, so the admissions are not shuffled at all and a hot
    municipality costs nothing extra.
    """
    adm = admissions.select(
        "n_aih",
        "source_file",
        to_text(F.col("int_MUNCOD")).alias("cod_sih"),
        "int_MUNNOME",
        F.col("ANO_CMPT").alias("ano"),
    ).where(F.col("cod_sih").isNotNull() & F.col("ano").isNotNull())
    pairs = adm.join(bounded_broadcast(_fleet_dimension(fleet), max_rows), ["cod_sih", "ano"])
    return pairs.select(
        "n_aih", "source_file", "cod_sih", "int_MUNNOME", "ano", "TOTAL_VEICULOS", "Populacao"
    )


def count_admissions_with_fleet(
    admissions: DataFrame, fleet: DataFrame, max_rows: int = _MAX_ROWS
) -> DataFrame:
    """Pairs of ``join_admissions_fleet`` counted per (int_MUNNOME, ano, TOTAL_VEICULOS, Populacao).

    Admissions are counted per municipality, year and name before the join and the counts summed after
    it, which equals counting the pairs.
    """
    counted = (
        admissions.select(
            to_text(F.col("int_MUNCOD")).alias("cod_sih"), F.col("ANO_CMPT").alias("ano"), "int_MUNNOME"
        )
        .where(F.col("cod_sih").isNotNull() & F.col("ano").isNotNull())
        .groupBy("cod_sih", "ano", "int_MUNNOME")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = counted.join(bounded_broadcast(_fleet_dimension(fleet), max_rows), ["cod_sih", "ano"])
    return sum_by(
        pairs, ["int_MUNNOME", "ano", "TOTAL_VEICULOS", "Populacao"], "n", "TOTAL_INTERNACOES"
    )


def casualties_per_vehicles(accidents: DataFrame, fleet: DataFrame, max_rows: int = _MAX_ROWS) -> DataFrame:
    """Deaths and injured per 10,000 vehicles per municipality and year, and the yearly change.

    Both sources hold copies of a municipality-year at most; one row of each is kept. They are paired on
    the 7-digit code and year (names play no part), the fleet side broadcast after a size check.
    ``VARIACAO`` compares ``TAXA_ACIDENTES_10K_VEICULOS`` with the previous year present, carrying the
    last known rate over a null.
    """
    acc = _one_row_per_key(accidents, ["codigo_ibge", "ano"]).select(
        "codigo_ibge", "ano", "municipio", "total_mortes", "total_feridos"
    )
    flt = _one_row_per_key(fleet, ["codigo_ibge", "ano"]).select(
        F.col("codigo_ibge").alias("f_cod"), F.col("ano").alias("f_ano"), "TOTAL_VEICULOS"
    )
    pairs = acc.join(
        bounded_broadcast(flt, max_rows),
        (F.col("codigo_ibge") == F.col("f_cod")) & (F.col("ano") == F.col("f_ano")),
    )
    casualties = add_measures(F.col("total_mortes"), F.col("total_feridos"))
    rows = pairs.select(
        "codigo_ibge",
        "ano",
        "municipio",
        "TOTAL_VEICULOS",
        casualties.alias("TOTAL_DE_ACIDENTES"),
        (safe_ratio(F.col("total_mortes"), F.col("TOTAL_VEICULOS")) * F.lit(10_000.0)).alias(
            "TAXA_MORTES_10K_VEICULOS"
        ),
        (safe_ratio(casualties, F.col("TOTAL_VEICULOS")) * F.lit(10_000.0)).alias(
            "TAXA_ACIDENTES_10K_VEICULOS"
        ),
    )
    return pct_change(rows, "TAXA_ACIDENTES_10K_VEICULOS", ["codigo_ibge"], ["ano"], "VARIACAO")


def admissions_by_weekday(admissions: DataFrame) -> DataFrame:
    """Land-transport admissions per state of the file, processing year and weekday of admission.

    ``PARTICIPACAO`` is the weekday's share of the state-year's admissions, in percent (an unknown
    weekday is its own null group, so shares add up to 100).
    """
    keyed = admissions.select(
        file_state(F.col("source_file")).alias("uf"),
        F.col("ANO_CMPT").alias("ano"),
        F.col("dia_semana_internacao").alias("dia_semana"),
    ).where(F.col("uf").isNotNull() & F.col("ano").isNotNull())
    counts = keyed.groupBy("uf", "ano", "dia_semana").agg(F.count(F.lit(1)).alias("TOTAL_INTERNACOES"))
    total = F.sum("TOTAL_INTERNACOES").over(Window.partitionBy("uf", "ano"))
    return counts.withColumn("PARTICIPACAO", percent_ratio(F.col("TOTAL_INTERNACOES"), total))
