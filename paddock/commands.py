"""Runnable analytics: each function takes a session and the folder holding the
tables, and returns the analytic as a DataFrame.  Most are lazy; full rankings and
the master table are stored first.

These are what the command line (``python -m paddock``) runs; the functions
under ``paddock.plans`` hold the logic and take DataFrames instead of paths.
Jobs that write datasets place them where ``paddock.session.output_dir`` says and
return one row per dataset written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.functions.columns import FINISHED_TEXTS
from paddock.plans import (
    car_effects, changes, championships, dashboard, feed_fields, jobs, marts, models, people, quality, records, rollups)
from paddock.plans.ingest import ingest_results as results_of
from paddock.session import output_dir
from paddock.sources.files import check_separate, write_many
from paddock.sources.tables import load_feed, load_tables, source_version
from paddock.streaming import championships as live
from paddock.streaming import jobs as streams


def _tables(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _master(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.master_table(load_tables(spark, root))


# -- summary datasets of the processing job -------------------------------------------------

def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return marts.driver_standings(_tables(spark, root))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return marts.constructor_standings(_tables(spark, root))


def driver_wins(spark: SparkSession, root: str) -> DataFrame:
    return marts.driver_wins(_tables(spark, root))


def driver_points_progression(spark: SparkSession, root: str) -> DataFrame:
    return marts.driver_points_progression(_tables(spark, root))


def driver_points_progression_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Each known driver's running points within each season, restarting every year."""
    return marts.driver_points_progression(_tables(spark, root), by_season=True)


def driver_consistency(spark: SparkSession, root: str) -> DataFrame:
    return marts.driver_consistency(_tables(spark, root))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    return marts.constructor_reliability(_tables(spark, root))


def points_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return marts.points_efficiency(_tables(spark, root))


def driver_standings_by_season(spark: SparkSession, root: str) -> DataFrame:
    return marts.driver_standings_by_season(_tables(spark, root))


def constructor_standings_by_season(spark: SparkSession, root: str) -> DataFrame:
    return marts.constructor_standings_by_season(_tables(spark, root))


def constructor_champions(spark: SparkSession, root: str) -> DataFrame:
    return marts.constructor_champions(_tables(spark, root))


def constructor_points_progression_by_season(spark: SparkSession, root: str) -> DataFrame:
    return marts.constructor_points_progression_by_season(_tables(spark, root))


# -- dashboard views -------------------------------------------------------------------------

def master_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Results of calendar races with race, driver and team labels, stored by year for all views."""
    out = out or output_dir(spark, "master", root)
    check_separate(out, [root])
    return jobs.store_master(_tables(spark, root), f"{out}/master_table")[0]


def active_drivers(spark: SparkSession, root: str) -> DataFrame:
    return rollups.active_drivers(_tables(spark, root))


def driver_career(spark: SparkSession, root: str) -> DataFrame:
    return rollups.driver_career(_tables(spark, root))


def driver_headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rollups.driver_headline_metrics(_tables(spark, root))


def driver_yearly(spark: SparkSession, root: str) -> DataFrame:
    return rollups.driver_yearly(_tables(spark, root))


def grid_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.grid_vs_finish(_master(spark, root))


def places_gained_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.places_gained_summary(_tables(spark, root))


def finish_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rollups.finish_distribution(_tables(spark, root))


def best_circuits(spark: SparkSession, root: str) -> DataFrame:
    return rollups.best_circuits(_tables(spark, root))


def team_list(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_list(_tables(spark, root))


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_summary(_tables(spark, root))


def team_dnf_rate(spark: SparkSession, root: str, finished: Sequence[str] = FINISHED_TEXTS) -> DataFrame:
    return rollups.team_dnf_rate(_tables(spark, root), finished)


def team_headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_headline_metrics(_tables(spark, root))


def driver_contribution(spark: SparkSession, root: str) -> DataFrame:
    return rollups.driver_contribution(_tables(spark, root))


def teammate_points_share(spark: SparkSession, root: str) -> DataFrame:
    return rollups.teammate_points_share(_tables(spark, root))


def season_list(spark: SparkSession, root: str) -> DataFrame:
    return rollups.season_list(_tables(spark, root))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    return rollups.season_standings(_tables(spark, root))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    return rollups.season_champions(_tables(spark, root))


def title_margin(spark: SparkSession, root: str) -> DataFrame:
    return rollups.title_margin(_tables(spark, root))


def title_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return rollups.title_trajectory(_tables(spark, root))


def team_champions(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_champions(_tables(spark, root))


def team_title_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return rollups.team_title_trajectory(_tables(spark, root))


def round_by_round_standings(spark: SparkSession, root: str) -> DataFrame:
    return rollups.round_by_round_standings(_tables(spark, root))


def title_decider_round(spark: SparkSession, root: str) -> DataFrame:
    return rollups.title_decider_round(_tables(spark, root))


def season_points_matrix(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Every season's round-by-driver points in long form; with ``year``, that season's matrix."""
    if year is not None:
        return dashboard.season_points_matrix_wide(_master(spark, root), year)
    return rollups.season_points_matrix(_tables(spark, root))


def grid_finish_correlation(spark: SparkSession, root: str) -> DataFrame:
    return rollups.grid_finish_correlation(_tables(spark, root))


def finish_from_grid_model(spark: SparkSession, root: str) -> DataFrame:
    return rollups.finish_from_grid_model(_tables(spark, root))


# -- season, career and record tables -------------------------------------------------------

def race_winners(spark: SparkSession, root: str) -> DataFrame:
    return records.race_winners(_tables(spark, root))


def circuit_win_leaders(spark: SparkSession, root: str) -> DataFrame:
    return records.circuit_win_leaders(_tables(spark, root))


def driver_first_win(spark: SparkSession, root: str) -> DataFrame:
    return records.driver_first_win(_tables(spark, root))


def age_at_first_win(spark: SparkSession, root: str) -> DataFrame:
    return records.age_at_first_win(_tables(spark, root))


def career_span(spark: SparkSession, root: str) -> DataFrame:
    return records.career_span(_tables(spark, root))


def dnf_causes(spark: SparkSession, root: str) -> DataFrame:
    return records.dnf_causes(_tables(spark, root))


def driver_team_seasons(spark: SparkSession, root: str) -> DataFrame:
    return records.driver_team_seasons(_tables(spark, root))


def driver_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return records.driver_season_summary(_tables(spark, root))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return records.team_season_summary(_tables(spark, root))


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    return records.season_overview(_tables(spark, root))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return records.teammate_head_to_head(_tables(spark, root))


def longest_scoring_streak(spark: SparkSession, root: str) -> DataFrame:
    return records.longest_scoring_streak(_tables(spark, root))


def pole_conversion(spark: SparkSession, root: str) -> DataFrame:
    return records.pole_conversion(_tables(spark, root))


def wins_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    return records.wins_by_nationality(_tables(spark, root))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    return records.approx_distinct_drivers_per_season(_tables(spark, root))


def approx_finish_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return records.approx_finish_quantiles(_tables(spark, root))


def dnf_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.dnf_risk_model(_tables(spark, root))


def driver_rating_iterative(spark: SparkSession, root: str) -> DataFrame:
    return models.driver_rating_iterative(_tables(spark, root))


def car_adjusted_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The place to expect of each driver in an average car; the cars' own places are written beside it."""
    out = out or output_dir(spark, "car-effects", root)
    check_separate(out, [root])
    drivers, cars = car_effects.car_adjusted_positions(_tables(spark, root))
    write_many([("drivers", drivers, f"{out}/drivers.parquet", "parquet", None),
                ("cars", cars, f"{out}/cars.parquet", "parquet", None)])
    return drivers


def rescored_titles(spark: SparkSession, root: str, systems: Sequence[str] = championships.POINTS_SYSTEMS) -> DataFrame:
    """The winner of every championship under other points systems."""
    return championships.rescored_titles(results_of(load_feed(spark, root)), systems)


def midseason_title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's chance of the title after half of the rounds, beside who won it."""
    return championships.midseason_title_odds(results_of(load_feed(spark, root)))


# -- data checks -----------------------------------------------------------------------------

def validate_results(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_results(_tables(spark, root))


def duplicate_result_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_result_ids(_tables(spark, root))


def namesake_drivers(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_drivers(_tables(spark, root))


def finish_rule_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return quality.finish_rule_disagreement(_tables(spark, root))


def bad_document_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.bad_document_report(load_feed(spark, root))


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_documents(load_feed(spark, root))


def refetched_documents(spark: SparkSession, root: str) -> DataFrame:
    return quality.refetched_documents(load_feed(spark, root))


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of seasons with the same number, code, name and nationality of a driver."""
    return changes.driver_history(load_feed(spark, root))


def result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Fields of results that differ between their first and their last document."""
    return changes.result_corrections(load_feed(spark, root))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields and types that landed documents hold, for each entity and season."""
    return feed_fields.field_profile(load_feed(spark, root))


def same_person_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver ids that belong to one person, despite a slip in name or birth date."""
    return people.same_person_drivers(_tables(spark, root).drivers)


def load_gaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Races left without results or calendar entry; the failed requests are written for fetching again."""
    out = out or output_dir(spark, "gaps", root)
    check_separate(out, [root])
    return jobs.find_load_gaps(load_feed(spark, root), out)


# -- loading the landed feed -----------------------------------------------------------------

def _load(spark: SparkSession, root: str, entity: str, out: str | None) -> DataFrame:
    out = out or output_dir(spark, f"load-{entity}", root)
    check_separate(out, [root])
    return jobs.load_entity(load_feed(spark, root), entity, out)


def ingest_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the drivers documents into the drivers table (first occurrence wins) and return it."""
    return _load(spark, root, "drivers", out)


def ingest_constructors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the constructors documents into the teams table (first occurrence wins) and return it."""
    return _load(spark, root, "constructors", out)


def ingest_races(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the race calendars into the races table, one row per (feed, race id), and return it."""
    return _load(spark, root, "races", out)


def ingest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the results documents into the results table, one row per (feed, result id), and return it."""
    return _load(spark, root, "results", out)


def ingest_undeclared_fields(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Driver and team fields that the declared tables leave out, as a table beside them."""
    out = out or output_dir(spark, "load-undeclared", root)
    check_separate(out, [root])
    return jobs.load_undeclared_fields(load_feed(spark, root), out)


# -- jobs that write datasets ----------------------------------------------------------------

def ingest_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "raw", root)
    check_separate(out, [root])
    return jobs.ingest_refresh(load_feed(spark, root), out)


def refresh_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "marts", root)
    check_separate(out, [root])
    return jobs.refresh_marts(_tables(spark, root), out)


def full_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "refresh", root)
    check_separate(out, [root])
    return jobs.full_refresh(load_feed(spark, root), f"{out}/raw", f"{out}/processed")


def publish_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "views", root)
    check_separate(out, [root])
    return jobs.publish_views(_tables(spark, root), out)


def export_raw_tables_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "csv", root)
    check_separate(out, [root])
    return jobs.export_raw_tables_csv(_tables(spark, root), out)


def quarantine_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean results to one table, broken ones with their reasons to another."""
    out = out or output_dir(spark, "quarantine", root)
    check_separate(out, [root])
    return jobs.quarantine_results(_tables(spark, root), out)


def dashboard_pages(spark: SparkSession, root: str, out: str | None = None, driver: str | None = None,
                    team: str | None = None, year: int | None = None,
                    finished: Sequence[str] = FINISHED_TEXTS) -> DataFrame:
    """Every figure of the driver, team and season pages for one choice of each.

    All come from one stored master table, which later calls find again for as long as
    the source files stay the same.
    """
    tables = _tables(spark, root)
    out = out or output_dir(spark, "pages", root)
    check_separate(out, [root])
    return dashboard.dashboard_pages(jobs.kept_master(tables, f"{out}/master-{source_version(tables)}"),
                                     driver, team, year, finished)


# -- incremental jobs, run until the landed files are consumed -------------------------------

def _run(query) -> None:
    query.awaitTermination()


def stream_ingest_drivers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert drivers from landed documents as a stream; the table always equals a full load."""
    out = out or output_dir(spark, "stream-drivers", root)
    _run(streams.ingest_drivers_stream(spark, f"{root}/feed_documents.parquet", f"{out}/table", f"{out}/progress"))
    return streams.ingested_drivers(spark, f"{out}/table")


def stream_ingest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge results from landed documents as a stream, keyed by (feed_id, result_id)."""
    out = out or output_dir(spark, "stream-results", root)
    _run(streams.ingest_results_stream(spark, f"{root}/feed_documents.parquet", f"{out}/table", f"{out}/progress"))
    return streams.ingested_results(spark, f"{out}/table")


def stream_driver_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All-time standings of known drivers kept current while result rows arrive as a stream."""
    out = out or output_dir(spark, "stream-standings", root)
    drivers = _tables(spark, root).drivers
    _run(streams.driver_standings_stream(spark, f"{root}/race_results.parquet", drivers, f"{out}/table",
                                         f"{out}/progress"))
    return streams.driver_standings_table(spark, f"{out}/table")


def feed_arrivals_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed documents per entity and fetch day, counted as they stream in, however late."""
    out = out or output_dir(spark, "stream-arrivals", root)
    _run(streams.feed_arrivals_stream(spark, f"{root}/feed_documents.parquet", f"{out}/table", f"{out}/progress"))
    return streams.feed_arrivals_table(spark, f"{out}/table")


def live_championship_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every championship's ranked drivers, kept current while documents land."""
    out = out or output_dir(spark, "live-championships", root)
    _run(live.championship_stream(spark, f"{root}/feed_documents.parquet", f"{out}/table", f"{out}/progress"))
    return live.current_championships(spark, f"{out}/table")
