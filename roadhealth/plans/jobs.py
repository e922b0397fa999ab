"""Jobs over the project tables.

Each function takes a ``SparkSession`` and the folder holding the project tables (one Parquet dataset
per table: ``admissions``, ``vehicle_fleet``, ``traffic_accidents``, ``works_portfolio``,
``death_counts``, ``death_rates``, ``admission_residences``, ``accident_victims``) and returns the job's result as a DataFrame. Jobs that write to the
silver layer write into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless a ``silver_root`` is given, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadhealth.config import DEFAULT, NATIONWIDE, JobConfig
from roadhealth.operators import filters
from roadhealth.plans import (
    admission_files,
    analytics,
    burden,
    conform,
    forecasts,
    indicators,
    loaders,
    municipalities,
    people,
    quality,
    reports,
    trends,
    versions,
    works_impact,
)
from roadhealth.sources import files as file_grid
from roadhealth.sources import tables
from roadhealth.sources.parquet import parquet_sink
from roadhealth.sources.tables import read_table
from roadhealth.workspace import new_run_folder


def _silver(spark: SparkSession, silver_root: str | None) -> str:
    return (silver_root or new_run_folder(spark, "silver")).rstrip("/")


def _series(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return indicators.death_series(
        read_table(spark, tables_dir, tables.DEATH_COUNTS),
        read_table(spark, tables_dir, tables.DEATH_RATES),
    )


def _admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, tables.ADMISSIONS)


def _fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, tables.FLEET)


def _accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, tables.ACCIDENTS)


def _works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, tables.WORKS)


# Reports ------------------------------------------------------------------------------------------


def admissions_vs_fleet(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Admission rate and population growth for the configured municipalities (default three)."""
    adm = conform.conform_admissions(loaders.select_admissions(_admissions(spark, tables_dir), cfg))
    fleet = conform.conform_fleet(loaders.select_fleet(_fleet(spark, tables_dir), cfg))
    return reports.admissions_vs_fleet(
        adm, fleet, per_code=cfg.municipalities is None, max_rows=cfg.broadcast_max_rows
    )


def admissions_vs_fleet_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admission-rate report for every municipality and state, groups kept apart by code."""
    return admissions_vs_fleet(spark, tables_dir, NATIONWIDE)


def accidents_vs_fleet(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Casualty, fatality and motorisation rates and casualty growth (default three municipalities)."""
    enriched = loaders.enrich_accidents(_accidents(spark, tables_dir), _series(spark, tables_dir), cfg)
    fleet = loaders.select_fleet(_fleet(spark, tables_dir), cfg)
    return reports.accidents_vs_fleet(
        conform.conform_accidents(enriched), fleet, max_rows=cfg.broadcast_max_rows
    )


def accidents_vs_fleet_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accidents-versus-fleet report for every municipality."""
    return accidents_vs_fleet(spark, tables_dir, NATIONWIDE)


def admissions_vs_works(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Admissions beside works finished per year, with admission growth (default three)."""
    adm = conform.conform_admissions(loaders.select_admissions(_admissions(spark, tables_dir), cfg))
    works = conform.conform_works(loaders.select_works(_works(spark, tables_dir), cfg))
    return reports.admissions_vs_works(adm, works, max_rows=cfg.broadcast_max_rows)


def admissions_vs_works_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admissions-versus-works report for every municipality and state."""
    return admissions_vs_works(spark, tables_dir, NATIONWIDE)


def join_accidents_fleet(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Enriched accident rows paired with fleet rows of equal code, year and name (default three)."""
    enriched = loaders.enrich_accidents(_accidents(spark, tables_dir), _series(spark, tables_dir), cfg)
    fleet = loaders.select_fleet(_fleet(spark, tables_dir), cfg)
    return reports.join_accidents_fleet(
        conform.conform_accidents(enriched), fleet, max_rows=cfg.broadcast_max_rows
    )


def join_yearly_counts(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Yearly admission counts beside works finished in the same year (default three)."""
    adm = conform.conform_admissions(loaders.select_admissions(_admissions(spark, tables_dir), cfg))
    works = conform.conform_works(loaders.select_works(_works(spark, tables_dir), cfg))
    return reports.join_yearly_counts(adm, works, max_rows=cfg.broadcast_max_rows)


# Nationwide analytics -----------------------------------------------------------------------------


def _national_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.land_transport_rows(_admissions(spark, tables_dir), NATIONWIDE)


def admissions_per_municipality_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per municipality and processing year, nationwide."""
    return analytics.admissions_per_municipality_year(_national_admissions(spark, tables_dir))


def works_finished_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public works finished per municipality and completion year, nationwide."""
    return analytics.works_finished_per_year(_works(spark, tables_dir))


def admissions_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of land-transport admissions per municipality, nationwide."""
    return analytics.admissions_growth(admissions_per_municipality_year(spark, tables_dir))


def fleet_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of fleet and population per municipality."""
    return analytics.fleet_growth(_fleet(spark, tables_dir))


def motorisation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per 100 inhabitants per municipality and year."""
    return analytics.motorisation_rate(_fleet(spark, tables_dir))


def casualty_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties, deaths per 100 injured and casualty growth from the accident source alone."""
    return analytics.casualty_growth(_accidents(spark, tables_dir))


def join_admissions_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every land-transport admission with the fleet row(s) of its municipality and year."""
    return analytics.join_admissions_fleet(
        _national_admissions(spark, tables_dir), _fleet(spark, tables_dir)
    )


def count_admissions_with_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission-fleet pairs counted per name, year, fleet size and population, nationwide."""
    return analytics.count_admissions_with_fleet(
        _national_admissions(spark, tables_dir), _fleet(spark, tables_dir)
    )


def casualties_per_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and casualties per 10,000 vehicles per municipality and year, with the yearly change."""
    return analytics.casualties_per_vehicles(_accidents(spark, tables_dir), _fleet(spark, tables_dir))


def admissions_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per state, year and weekday of admission, with each weekday's share."""
    return analytics.admissions_by_weekday(_national_admissions(spark, tables_dir))


# Filters ------------------------------------------------------------------------------------------


def filter_diagnosis(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Land-transport admissions (secondary diagnosis V01-V89) of every file."""
    rows = filters.filter_diagnosis(
        _admissions(spark, tables_dir), "DIAGSEC1", cfg.diagnosis_prefix, cfg.excluded_prefix
    )
    return rows.select("n_aih", "source_file", "int_MUNCOD", "ANO_CMPT", "DIAGSEC1")


def filter_municipalities(
    spark: SparkSession, tables_dir: str, codes: tuple = (3304557, 5300108.0, "3550308")
) -> DataFrame:
    """Works rows of listed municipalities, the codes given as integers, floats or text."""
    rows = filters.filter_municipalities(_works(spark, tables_dir), "codigo_ibge", codes)
    return rows.select("id_obra", "codigo_ibge", "ano_fim_obra")


def filter_years(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Base death-series rows of the configured years (default 2010-2020)."""
    base = read_table(spark, tables_dir, tables.DEATH_COUNTS).where(F.col("serie") == "total")
    return filters.filter_years(base, "periodo", cfg.series_years).select(
        "cod", "nome", "periodo", "valor", "serie"
    )


# Death-series wide table --------------------------------------------------------------------------


def mortality_indicators(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The twelve-measure death table of the configured municipalities, 2010-2020."""
    return indicators.mortality_indicators(
        _series(spark, tables_dir), cfg.municipalities, cfg.series_years, cfg.broadcast_max_rows
    )


def mortality_indicators_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-measure death table for every municipality."""
    return mortality_indicators(spark, tables_dir, NATIONWIDE)


# Loaders and key conformance ----------------------------------------------------------------------


def load_accidents(
    spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT, silver_root: str | None = None
) -> DataFrame:
    """Accident rows enriched with the death measures, written to silver and read back."""
    path = f"{_silver(spark, silver_root)}/accidents"
    return loaders.load_accidents(_accidents(spark, tables_dir), _series(spark, tables_dir), path, cfg)


def load_accidents_national(
    spark: SparkSession, tables_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Every accident row enriched with the death measures, written to silver and read back."""
    return load_accidents(spark, tables_dir, NATIONWIDE, silver_root)


def load_fleet(
    spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT, silver_root: str | None = None
) -> DataFrame:
    """Fleet rows of the configured municipalities, written to silver and read back."""
    path = f"{_silver(spark, silver_root)}/fleet"
    return loaders.load_fleet(_fleet(spark, tables_dir), path, cfg)


def load_works(
    spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT, silver_root: str | None = None
) -> DataFrame:
    """Works rows of the configured municipalities, written to silver and read back."""
    path = f"{_silver(spark, silver_root)}/works"
    return loaders.load_works(_works(spark, tables_dir), path, cfg)


def load_admissions(
    spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT, silver_root: str | None = None
) -> DataFrame:
    """Land-transport admissions to the state-partitioned silver table, read back.

    Absent monthly files are written to the side table ``admissions_missing_files``.
    """
    root = _silver(spark, silver_root)
    load = loaders.load_admissions(
        _admissions(spark, tables_dir), f"{root}/admissions", cfg, f"{root}/admissions_missing_files"
    )
    return load.table


def load_admissions_national(
    spark: SparkSession, tables_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Land-transport admissions of every state and municipality to the silver table, read back."""
    return load_admissions(spark, tables_dir, NATIONWIDE, silver_root)


def conform_admission_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver admissions (default load) with the shared key ``cod_sih``."""
    return conform.conform_admissions(load_admissions(spark, tables_dir))


def conform_fleet_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fleet rows (default load) with the shared key ``cod_sih``."""
    return conform.conform_fleet(load_fleet(spark, tables_dir))


def conform_accident_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver accident rows (default load) with the shared key ``cod_sih``."""
    return conform.conform_accidents(load_accidents(spark, tables_dir))


def conform_works_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver works rows (default load) with ``cod_sih`` and the completion year as text."""
    return conform.conform_works(load_works(spark, tables_dir))


# Monthly admission files --------------------------------------------------------------------------


def missing_months(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Requested state-year-month admission files that no row names (default DF, RJ, SP; 2015-2021)."""
    return file_grid.missing_months(
        _admissions(spark, tables_dir), cfg.state_list, cfg.admission_years, cfg.months
    )


def monthly_scan(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Raw rows of the requested monthly files, tagged with each file's state, year and month."""
    return admission_files.monthly_scan(
        _admissions(spark, tables_dir), cfg.state_list, cfg.admission_years, cfg.months
    )


def admissions_per_month(spark: SparkSession, tables_dir: str, cfg: JobConfig = NATIONWIDE) -> DataFrame:
    """Land-transport admissions per state file over the full grid, absent files included."""
    return admission_files.admissions_per_month(
        _admissions(spark, tables_dir), cfg.state_list, cfg.admission_years, cfg.months,
        cfg.diagnosis_prefix, cfg.excluded_prefix,
    )


def late_files(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Monthly files that landed more than ``days`` days after their month ended."""
    return admission_files.late_files(_admissions(spark, tables_dir), days)


def approx_distinct_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per state and year across all files."""
    return admission_files.approx_distinct_admissions(_admissions(spark, tables_dir))


# Data quality -------------------------------------------------------------------------------------


def duplicate_admission_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission records delivered more than once identically, with their number of copies."""
    return quality.duplicate_admission_rows(_admissions(spark, tables_dir))


def admission_state_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions whose recorded state differs from the state of their file."""
    return quality.admission_state_mismatch(_admissions(spark, tables_dir))


def quarantine_admissions(
    spark: SparkSession, tables_dir: str, silver_root: str | None = None
) -> DataFrame:
    """Validate raw admissions: quarantined rows go to a side table, clean rows to the silver load.

    Returns the quarantine table (n_aih, source_file, reason).
    """
    root = _silver(spark, silver_root)
    clean, held = quality.split_quarantine(_admissions(spark, tables_dir))
    path = f"{root}/admissions_quarantine"
    parquet_sink(held.select(*clean.columns, "reason"), path)
    loaders.load_admissions(clean, f"{root}/admissions", NATIONWIDE)
    return spark.read.parquet(path).select("n_aih", "source_file", "reason")


def death_series_key_problems(spark: SparkSession, tables_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Death-series keys the wide join would null out ('missing'), multiply ('repeated') or drop ('orphan')."""
    return quality.death_series_key_problems(
        read_table(spark, tables_dir, tables.DEATH_COUNTS),
        read_table(spark, tables_dir, tables.DEATH_RATES),
        cfg.series_years,
    )


def accident_fleet_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-years lost by the accidents-versus-fleet join through differently spelled names."""
    return quality.accident_fleet_name_mismatch(_accidents(spark, tables_dir), _fleet(spark, tables_dir))


# Corrections and reloads --------------------------------------------------------------------------

# Landing time splitting the admission files into the two batches of the upsert and reload jobs.
DEFAULT_CUTOFF = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def admissions_latest_version(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    silver_root: str | None = None,
) -> DataFrame:
    """Upsert admissions into the latest-version silver table, in landing order, and read it back.

    Files landed by ``cutoff`` are merged first and the rest second, as a daily job would see them.
    """
    path = f"{_silver(spark, silver_root)}/admissions_latest"
    raw = _admissions(spark, tables_dir)
    landed = F.col("file_mtime") <= F.lit(cutoff)
    versions.upsert_latest_versions(raw.where(landed), path)
    versions.upsert_latest_versions(raw.where(~landed | F.col("file_mtime").isNull()), path)
    return versions.read_latest_versions(spark, path)


def reload_admission_states(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    states: tuple[str, ...] = ("RJ", "SP"),
    silver_root: str | None = None,
) -> DataFrame:
    """Reload some states of an existing silver admission table from all files.

    The table first holds the national load of the files landed by ``cutoff``. Reloading ``states``
    replaces each of them whole (emptying a state that now yields no rows) and leaves the other states
    as they were.
    """
    path = f"{_silver(spark, silver_root)}/admissions"
    raw = _admissions(spark, tables_dir)
    loaders.load_admissions(raw.where(F.col("file_mtime") <= F.lit(cutoff)), path, NATIONWIDE)
    loaders.load_admissions(raw, path, NATIONWIDE.with_(states=tuple(states)))
    return loaders.read_silver_admissions(spark, path)


# Hospital burden ----------------------------------------------------------------------------------


def admission_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and in-hospital deaths of land-transport admissions per municipality and year, nationwide."""
    return burden.admission_costs(_national_admissions(spark, tables_dir))


def admission_costs_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of land-transport admissions per state, year and age band, nationwide."""
    return burden.admission_costs_by_age(_national_admissions(spark, tables_dir))


def casualty_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's municipalities ranked by road casualties per inhabitant over all years."""
    return burden.casualty_hotspots(_accidents(spark, tables_dir), _fleet(spark, tables_dir))


def admission_length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in hospital of land-transport admissions per municipality and year, nationwide."""
    return burden.admission_length_of_stay(_national_admissions(spark, tables_dir))


def admissions_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per municipality, year, age band and sex, with their share."""
    return burden.admissions_by_age_sex(_national_admissions(spark, tables_dir))


def works_investment_vs_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works finished and money invested per municipality and year beside that and the next year's casualties."""
    return works_impact.works_investment_vs_casualties(
        _works(spark, tables_dir), _accidents(spark, tables_dir)
    )


def state_admission_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per 100,000 inhabitants per state and year."""
    return burden.state_admission_rates(_national_admissions(spark, tables_dir), _fleet(spark, tables_dir))


def motorcycle_share_vs_motorcyclist_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Motorcyclists' share of land-transport admissions beside motorcycles' share of the fleet."""
    return burden.motorcycle_share_vs_motorcyclist_admissions(
        _national_admissions(spark, tables_dir), _fleet(spark, tables_dir)
    )


def admissions_by_admission_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per municipality, year and admission character, with deaths and shares."""
    return burden.admissions_by_admission_type(_national_admissions(spark, tables_dir))


def admissions_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per municipality, year and discharge reason, with stay and share."""
    return burden.admissions_by_outcome(_national_admissions(spark, tables_dir))


# Across sources -----------------------------------------------------------------------------------


def municipality_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's usual name and state, by what most rows of all sources say."""
    deaths = [read_table(spark, tables_dir, name) for name in (tables.DEATH_COUNTS, tables.DEATH_RATES)]
    return municipalities.municipality_registry(
        _admissions(spark, tables_dir), _fleet(spark, tables_dir), _accidents(spark, tables_dir), _works(spark, tables_dir), *deaths
    )


def municipality_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, works, fleet, population, casualties and deaths per municipality and year of 2015-2021."""
    return municipalities.municipality_year_panel(
        _national_admissions(spark, tables_dir),
        _fleet(spark, tables_dir),
        _accidents(spark, tables_dir),
        _works(spark, tables_dir),
        read_table(spark, tables_dir, tables.DEATH_COUNTS),
        municipality_registry(spark, tables_dir),
    )


def growth_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far admissions and casualties grow together with fleet, population and finished works."""
    return trends.growth_correlations(
        fleet_growth(spark, tables_dir),
        works_finished_per_year(spark, tables_dir),
        admissions_growth(spark, tables_dir),
        casualty_growth(spark, tables_dir),
    )


def monthly_admission_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a state's land-transport admissions exceed those of earlier years' same months."""
    return trends.monthly_admission_alerts(admissions_per_month(spark, tables_dir))


# People and hospitals -----------------------------------------------------------------------------


def admission_rates_by_residence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per inhabitant by where the injured live, and how many are treated elsewhere."""
    return people.admission_rates_by_residence(
        _national_admissions(spark, tables_dir), read_table(spark, tables_dir, tables.RESIDENCES), _fleet(spark, tables_dir)
    )


def casualties_by_road_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties of each road-user type beside the fleet of the matching vehicle type."""
    return people.casualties_by_road_user(read_table(spark, tables_dir, tables.VICTIMS), _fleet(spark, tables_dir))


def hospital_deaths_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hospital's deaths among land-transport admissions beside those its patients lead one to expect."""
    return people.hospital_deaths_vs_expected(_national_admissions(spark, tables_dir))


# Effects and forecasts ----------------------------------------------------------------------------


def works_effect_on_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of casualty rates around finished works beside that of a similar municipality without any."""
    return works_impact.works_effect_on_casualties(
        _works(spark, tables_dir), _accidents(spark, tables_dir), _fleet(spark, tables_dir)
    )


def admissions_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions per state and month of admission, completed for those still to be processed."""
    return forecasts.admissions_nowcast(_national_admissions(spark, tables_dir))


def admissions_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-transport admissions expected in each state's monthly files of 2022, with a 90% range."""
    return forecasts.admissions_forecast(admissions_per_month(spark, tables_dir))
