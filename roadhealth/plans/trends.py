"""What the yearly and monthly counts say together: growth that goes hand in hand, and months out of line."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadhealth.functions.keys import float_code_to_key, whole_number

FACTORS = ("vehicles_change", "population_change", "TOTAL_OBRAS")
RESPONSES = ("PERCENTUAL_AUMENTO_INTERNACOES", "PERCENTUAL_AUMENTO_ACIDENTES")


def _measures(df: DataFrame, code: Column, names: tuple[str, ...], kind: str) -> DataFrame:
    """``(cod_sih, ano, kind, <kind>_value)``: one row per named measure that is neither null nor infinite."""
    measures = F.array(*[F.struct(F.lit(n).alias(kind), F.col(n).cast("double").alias(f"{kind}_value")) for n in names])
    rows = df.select(code.alias("cod_sih"), whole_number(F.col("ano")).alias("ano"), F.inline(measures))
    return rows.where(F.abs(f"{kind}_value") < float("inf"))


def growth_correlations(
    fleet_growth: DataFrame, works_per_year: DataFrame, admissions_growth: DataFrame, casualty_growth: DataFrame
) -> DataFrame:
    """Pearson correlation of each growth factor with each response over municipality-years that have both.

    Factors are the changes of fleet and population and the works finished; responses the changes of admissions
    and casualties. One row per combination, with ``n`` observations; ``correlacao`` is null below two of them
    or where one side never varies. The inputs are the yearly tables of ``analytics``; only their growth columns
    are joined, on municipality and year, and the sums behind each coefficient are added up inside the tasks.
    """
    seven_digits, six_digits = float_code_to_key(F.col("codigo_ibge")), F.col("cod_sih")
    factors = _measures(fleet_growth, seven_digits, FACTORS[:2], "fator").unionByName(
        _measures(works_per_year, six_digits, FACTORS[2:], "fator")
    )
    responses = _measures(admissions_growth, six_digits, RESPONSES[:1], "resposta").unionByName(
        _measures(casualty_growth, seven_digits, RESPONSES[1:], "resposta")
    )
    x, y = F.col("fator_value"), F.col("resposta_value")
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # Not F.corr: with ANSI arithmetic it fails where one side never varies.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    found = factors.join(responses, ["cod_sih", "ano"]).groupBy("fator", "resposta").agg(
        F.count(F.lit(1)).alias("n"), F.when(varies, correlation).alias("correlacao")
    )
    pairs = F.array(*[F.struct(F.lit(f).alias("fator"), F.lit(r).alias("resposta")) for f, r in product(FACTORS, RESPONSES)])
    every = fleet_growth.sparkSession.range(1).select(F.inline(pairs))
    return every.join(found, ["fator", "resposta"], "left").select(
        "fator", "resposta", F.coalesce("n", F.lit(0)).alias("n"), "correlacao"
    )


def monthly_admission_alerts(per_month: DataFrame, deviations: float = 1.96, min_years: int = 3) -> DataFrame:
    """Months whose admissions exceed what the same months of earlier years lead one to expect.

    ``per_month`` is ``admissions_per_month``; months whose file is absent are neither judged nor taken as 0.
    The limit lies ``deviations`` sample standard deviations above the mean of the earlier years; with fewer
    than ``min_years`` of them ``esperado``, ``limite`` and ``alerta`` are null.
    """
    earlier = Window.partitionBy("uf", "mes").orderBy("ano").rowsBetween(Window.unboundedPreceding, -1)
    enough = F.col("n_anos") >= min_years
    limit = F.col("mean") + deviations * F.col("deviation")
    return (
        per_month.where("file_present")
        .withColumns(
            {
                "n_anos": F.count("n_rows").over(earlier),
                "mean": F.avg("n_rows").over(earlier),
                "deviation": F.stddev_samp("n_rows").over(earlier),
            }
        )
        .select(
            "uf", "ano", "mes", "n_rows", "n_anos", F.when(enough, F.col("mean")).alias("esperado"),
            F.when(enough, limit).alias("limite"), F.when(enough, F.col("n_rows") > limit).alias("alerta"),
        )
    )
