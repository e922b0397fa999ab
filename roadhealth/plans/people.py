"""Who is hurt, where they live and how they fare: reports that judge places and hospitals by their people.

Large tables are counted before anything else: what is compared and joined afterwards grows with the
number of municipalities or hospitals, not with the number of admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.functions.keys import drop_check_digit, to_text

# Road-user types as the victims table names them, each with the fleet column of its vehicles, if any.
ROAD_USERS = {
    "pedestre": None,
    "ciclista": None,
    "motociclista": "MOTOCICLETA",
    "automóvel": "AUTOMOVEL",
    "caminhão": "CAMINHAO",
    "ônibus": "ONIBUS",
}


def admission_rates_by_residence(admissions: DataFrame, residences: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per (cod_sih, ano): admissions of residents, those treated elsewhere, those treated here, and the rate.

    ``residences`` gives one municipality per admission number; it grows with the admissions, so the two are
    joined with a shuffle on that number, which no municipality can make uneven. An admission without a known
    residence counts only where it was treated, one without a place of treatment only where the patient lives.
    """
    treated, lives = F.col("int_MUNCOD"), F.col("res_MUNCOD")
    flows = (
        admissions.select("n_aih", "int_MUNCOD", F.col("ANO_CMPT").alias("ano"))
        .join(residences.select("n_aih", "res_MUNCOD"), "n_aih", "left")
        .groupBy("ano", "int_MUNCOD", "res_MUNCOD")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.lit(0).cast("long")
    away = F.when(treated != lives, F.col("n")).otherwise(none)
    ends = F.array(
        F.struct(lives.alias("code"), F.col("n").alias("residents"), away.alias("away"), none.alias("local")),
        F.struct(treated.alias("code"), none.alias("residents"), none.alias("away"), F.col("n").alias("local")),
    )
    counts = (
        flows.select("ano", F.inline(ends))
        .where(F.col("code").isNotNull())
        .groupBy(to_text(F.col("code")).alias("cod_sih"), "ano")
        .agg(
            F.sum("residents").alias("INTERNACOES_RESIDENTES"),
            F.sum("away").alias("INTERNACOES_FORA"),
            F.sum("local").alias("INTERNACOES_LOCAIS"),
        )
    )
    people = fleet.groupBy(drop_check_digit(F.col("codigo_ibge")).alias("cod_sih"), "ano").agg(
        F.max("Populacao").alias("Populacao")
    )
    rate = F.try_divide("INTERNACOES_RESIDENTES", "Populacao") * 100
    return counts.join(people, ["cod_sih", "ano"], "left").select(
        *counts.columns, "Populacao", rate.alias("TAXA_INTERNACOES_POPULACAO")
    )


def casualties_by_road_user(victims: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per (codigo_ibge, ano, tipo): casualties and their share, beside the matching vehicles and theirs.

    Types are compared without case and surrounding blanks; any other than those of ``ROAD_USERS`` is
    'outros'. Rows delivered twice count once. Both tables are dealt out by municipality and year once, and
    every later step keeps that order.
    """
    keys = ["codigo_ibge", "ano"]
    named = F.lower(F.trim("tipo_vitima"))
    kind = F.when(named.isin(*ROAD_USERS), named).otherwise("outros")
    groups = (
        victims.repartition(*keys)
        .dropDuplicates([*keys, "tipo_vitima"])
        .groupBy(*keys, kind.alias("tipo"))
        .agg(F.sum("total_mortes").alias("total_mortes"), F.sum("total_feridos").alias("total_feridos"))
        .withColumn("TOTAL_DE_ACIDENTES", F.col("total_mortes") + F.col("total_feridos"))
        .withColumn("everyone", F.sum("TOTAL_DE_ACIDENTES").over(Window.partitionBy(*keys)))
    )
    vehicles = F.coalesce(*[F.when(F.col("tipo") == t, F.col(c)) for t, c in ROAD_USERS.items() if c])
    return (
        groups.join(fleet.dropDuplicates(keys).drop("municipio", "UF"), keys, "left")
        .withColumn("veiculos", vehicles)
        .select(
            *keys, "tipo", "total_mortes", "total_feridos", "TOTAL_DE_ACIDENTES",
            F.try_divide("TOTAL_DE_ACIDENTES", "everyone").alias("PERCENTUAL_ACIDENTES"),
            "veiculos",
            F.try_divide("veiculos", "TOTAL_VEICULOS").alias("PERCENTUAL_FROTA"),
            (F.try_divide("TOTAL_DE_ACIDENTES", "veiculos") * 100).alias("TAXA_ACIDENTES_VEICULOS"),
        )
    )


def hospital_deaths_vs_expected(admissions: DataFrame) -> DataFrame:
    """Per hospital (CNES): admissions, deaths, deaths expected from its patients, and the ratio of the two.

    Patients are alike when age, sex and group of the main diagnosis are equal, unknown values included. Each
    is expected to die as often as all patients like them in the country. Admissions without a hospital count
    in these risks and have no row. Admissions are counted per hospital and kind of patient first, so a kind
    holds one row per hospital, however common it is.
    """
    alike = ["def_idade_pub", "sexo", "def_diag_princ_grupo"]
    died = F.lower(F.trim("def_morte")) == "sim"
    cells = (
        admissions.withColumn("sexo", F.lower(F.trim("def_sexo")))
        .groupBy("CNES", *alike)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(died, F.lit(False))).alias("deaths"))
    )
    country = Window.partitionBy(*alike)
    risk = F.sum("deaths").over(country) / F.sum("n").over(country)
    return (
        cells.withColumn("expected", F.col("n") * risk)
        .where(F.col("CNES").isNotNull())
        .groupBy("CNES")
        .agg(
            F.sum("n").alias("TOTAL_INTERNACOES"),
            F.sum("deaths").alias("obitos"),
            F.sum("expected").alias("obitos_esperados"),
        )
        .withColumn("razao", F.try_divide("obitos", "obitos_esperados"))
    )
