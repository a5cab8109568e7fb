"""The batch jobs: loading, processing, publishing and exporting.

* ``load_entity`` -- one entity's landed documents to its raw table (header CSV).
* ``ingest_refresh`` -- landed documents to the four raw tables (header CSV).
* ``refresh_marts`` -- the four raw tables to the seven summary datasets.
* ``full_refresh`` -- both, in order, the second reading what the first wrote.
* ``publish_views`` -- the master table (partitioned by year) and every
  dashboard view, each computed from the stored master table.
* ``export_raw_tables_csv`` -- a CSV round trip of the four raw tables.

Each job returns a small DataFrame with one row per dataset it wrote.  Every
dataset is written with ``mode('overwrite')``, replacing the previous one
whole; no job writes where it reads.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import dashboard
from paddock.plans.feed_fields import undeclared_fields
from paddock.plans.ingest import INGESTERS
from paddock.plans.marts import MARTS, SHARED_TOTALS
from paddock.plans.quality import failed_requests, judged_results, load_gaps
from paddock.session import materialize
from paddock.sources.feed import DEFAULT_SEASONS, ENTITIES, parse_documents, parsed_counts
from paddock.sources.files import read_csv, write_counted, write_many
from paddock.sources.tables import INGESTED_SCHEMAS, SCHEMAS, RacingTables, load_tables

# file name of each entity's raw table
RAW_NAMES = {"drivers": "drivers", "constructors": "constructors", "races": "races", "results": "results"}
# the racing table each entity loads into
_LOGICAL = {"drivers": "drivers", "constructors": "teams", "races": "races", "results": "results"}

_log = logging.getLogger(__name__)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def refresh_marts(t: RacingTables, out_dir: str) -> DataFrame:
    """Write the seven summary datasets under ``out_dir``, one Parquet dataset each.

    The results are read three times: for the totals of drivers, for those of
    teams, and for the progression.  The totals are kept (one row for each
    driver or team) and the other six datasets come from them.
    """
    spark = t.results.sparkSession
    totals = {build: materialize(build(t.results)) for build in dict.fromkeys(SHARED_TOTALS.values())}
    built = {name: build(t, totals[SHARED_TOTALS[name]]) if name in SHARED_TOTALS else build(t)
             for name, build in MARTS.items()}
    written = write_many([(name, df, f"{out_dir}/{name}.parquet", "parquet", None) for name, df in built.items()])
    return _report(spark, written, "mart string, rows bigint")


def ingest_refresh(feed: DataFrame, out_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Load the landed documents into the four raw tables under ``out_dir``.

    The bodies are read and parsed once; the counts and all four tables come
    from the parsed documents.  All four tables are built and materialised
    (checkpointed to the shared checkpoint folder, which also runs every
    required-field check) before any is written, so a bad document fails the
    job with nothing written.  An entity without a usable document keeps its
    previous table.
    """
    spark = feed.sparkSession
    parsed = materialize(parse_documents(feed, seasons))
    counts = {r["entity"]: (r["documents"], r["skipped"]) for r in parsed_counts(parsed).collect()}
    usable = [e for e in ENTITIES if counts.get(e, (0, 0))[0] - counts.get(e, (0, 0))[1] > 0]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {e: pool.submit(lambda e=e: materialize(INGESTERS[e](parsed, seasons))) for e in usable}
        built = {e: f.result() for e, f in futures.items()}
    saved = dict(write_many([(e, built[e], f"{out_dir}/{RAW_NAMES[e]}", "csv", None) for e in usable]))
    rows = [(e, *counts.get(e, (0, 0)), saved.get(e, 0)) for e in ENTITIES]
    return _report(spark, rows, "entity string, documents bigint, skipped bigint, rows bigint")


def find_load_gaps(feed: DataFrame, out_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Races that loading leaves without results or calendar entry.

    Every failed request, of any entity, is written to ``requests`` for fetching again.
    """
    parsed = materialize(parse_documents(feed, seasons))
    failed = materialize(failed_requests(parsed))
    write_counted(failed, f"{out_dir}/requests.parquet")
    return load_gaps(INGESTERS["races"](parsed, seasons), INGESTERS["results"](parsed, seasons), failed)


def load_undeclared_fields(feed: DataFrame, out_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Write the undeclared fields of the loaded drivers and teams as a table beside theirs, and return it."""
    fields = materialize(undeclared_fields(feed, seasons))
    write_counted(fields, f"{out_dir}/undeclared_fields.parquet")
    return fields


def load_entity(feed: DataFrame, entity: str, out_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Load one entity's documents into its raw table under ``out_dir`` and return the table.

    Unusable documents are skipped and counted (logged); the table is built
    and checked in the checkpoint folder before it replaces the old one, and
    an entity without a usable document leaves the old table as it was.
    """
    spark = feed.sparkSession
    parsed = materialize(parse_documents(feed.where(F.col("entity") == entity), seasons))
    counts = parsed_counts(parsed).first()
    documents, skipped = (counts["documents"], counts["skipped"]) if counts else (0, 0)
    _log.info("%s: %d documents read, %d skipped as unusable", entity, documents, skipped)
    path = f"{out_dir}/{RAW_NAMES[entity]}"
    if documents - skipped > 0:
        write_counted(materialize(INGESTERS[entity](parsed, seasons)), path, fmt="csv")
    schema = INGESTED_SCHEMAS[_LOGICAL[entity]]
    try:
        return read_csv(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def full_refresh(feed: DataFrame, raw_dir: str, mart_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Load the documents into raw tables, then rebuild the summary datasets from them.

    Processing reads the tables the load wrote (as header CSV under their
    declared schemas); ingested race ids repeat across feeds, so race joins
    match on (feed_id, race_id).
    """
    spark = feed.sparkSession
    loaded = ingest_refresh(feed, raw_dir, seasons).collect()
    tables = load_tables(spark, raw_dir, fmt="csv", ingested=True, missing_as_empty=True)
    marts = refresh_marts(tables, mart_dir).collect()
    rows = [(r["entity"], r["rows"]) for r in loaded] + [(r["mart"], r["rows"]) for r in marts]
    return _report(spark, rows, "dataset string, rows bigint")


def store_master(t: RacingTables, path: str) -> tuple[DataFrame, int]:
    """Write the master table by year and return the stored copy with its number of rows.

    A view of one season then reads that season's folder alone.
    """
    built = dashboard.master_table_by_block(t)
    rows = write_counted(built, path, partition_by=["year"], gather=False)
    return built.sparkSession.read.schema(built.schema).parquet(path).select(*built.columns), rows


def kept_master(t: RacingTables, path: str) -> DataFrame:
    """The master table stored at ``path``, written first if nothing is there."""
    schema = dashboard.master_table(t).schema
    try:
        return t.results.sparkSession.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store_master(t, path)[0]


def quarantine_results(t: RacingTables, out_dir: str) -> DataFrame:
    """Write clean results, once each, to ``results`` and broken ones with their reasons to ``quarantine``.

    Both tables replace those of the last run.  Returns all rows with copies and reasons.
    """
    judged = materialize(judged_results(t))
    clean = F.size("reasons") == 0
    write_many([("results", judged.where(clean).select(*t.results.columns), f"{out_dir}/results.parquet", "parquet", None),
                ("quarantine", judged.where(~clean), f"{out_dir}/quarantine.parquet", "parquet", None)])
    return judged


def publish_views(t: RacingTables, out_dir: str) -> DataFrame:
    """Store the master table (partitioned by year) and every dashboard view.

    The master table is computed once; each view then reads the stored copy,
    which both shares the joins and cuts the lineage of the views.
    """
    spark = t.results.sparkSession
    master, rows = store_master(t, f"{out_dir}/master_table")
    written = [("master_table", rows)]
    written += write_many([(name, view(master), f"{out_dir}/{name}", "parquet", None)
                           for name, view in dashboard.VIEWS.items()])
    return _report(spark, written, "dataset string, rows bigint")


def _row_digests(df: DataFrame) -> DataFrame:
    """The MD5 of every row, over all its columns and with NULL apart from empty text."""
    return df.select(F.unhex(F.md5(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))).alias("digest"))


def export_raw_tables_csv(t: RacingTables, out_dir: str) -> DataFrame:
    """Write the four raw tables as header CSV, read them back and count mismatches.

    ``mismatched`` counts read-back rows left over after pairing them one to
    one with equal original rows (``exceptAll``, NULLs equal).  Rows are paired
    by the MD5 of all their values, so that only 16 bytes of each are moved.
    """
    spark = t.results.sparkSession
    rows = []
    for logical, df in (("results", t.results), ("races", t.races), ("drivers", t.drivers), ("teams", t.teams)):
        name = {"results": "race_results", "races": "race_calendar", "drivers": "driver_roster",
                "teams": "team_roster"}[logical]
        path = f"{out_dir}/{name}"
        written = write_counted(df, path, fmt="csv")
        back = read_csv(spark, path, SCHEMAS[logical])
        original = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[logical].fields])
        mismatched = _row_digests(back).exceptAll(_row_digests(original)).count()
        rows.append((name, written, mismatched))
    return _report(spark, rows, "table string, rows bigint, mismatched bigint")



def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS name, (SELECT count(*) FROM ({sql.strip()}) q) AS rows"


def _counts_sql(label: str, parts: dict[str, str]) -> str:
    body = "\nUNION ALL ".join(_count_sql(n, s) for n, s in parts.items())
    return f"SELECT name AS {label}, CAST(rows AS BIGINT) AS rows FROM ({body}) c"


def _build_sql() -> dict[str, str]:
    from paddock.plans import ingest, marts, quality

    ingest_sql = {"drivers": ingest.INGEST_DRIVERS_SQL, "constructors": ingest.INGEST_CONSTRUCTORS_SQL,
                  "races": ingest.INGEST_RACES_SQL, "results": ingest.INGEST_RESULTS_SQL}
    mart_sql = {"driver_standings": marts.DRIVER_STANDINGS_SQL,
                "constructor_standings": marts.CONSTRUCTOR_STANDINGS_SQL,
                "driver_wins": marts.DRIVER_WINS_SQL,
                "driver_points_progression": marts.DRIVER_POINTS_PROGRESSION_SQL,
                "driver_consistency": marts.DRIVER_CONSISTENCY_SQL,
                "constructor_reliability": marts.CONSTRUCTOR_RELIABILITY_SQL,
                "points_efficiency": marts.POINTS_EFFICIENCY_SQL}
    view_sql = {"master_table": dashboard.MASTER_TABLE_SQL}
    for name in dashboard.VIEWS:
        view_sql[name] = getattr(dashboard, name.upper() + "_SQL")
    rows = _counts_sql("entity", ingest_sql)
    ingest_refresh_sql = f"""
WITH d AS (SELECT entity, count(*) AS documents, count(*) FILTER (WHERE NOT {quality._USABLE_SQL}) AS skipped
           FROM feed_documents WHERE season BETWEEN 2018 AND 2024 GROUP BY entity),
r AS ({rows})
SELECT e.entity, CAST(coalesce(d.documents, 0) AS BIGINT) AS documents,
       CAST(coalesce(d.skipped, 0) AS BIGINT) AS skipped, CAST(r.rows AS BIGINT) AS rows
FROM (VALUES ('drivers'), ('constructors'), ('races'), ('results')) e(entity)
LEFT JOIN d ON d.entity = e.entity JOIN r ON r.entity = e.entity
"""
    export_sql = """
SELECT 'race_results' AS "table", count(*) AS rows, CAST(0 AS BIGINT) AS mismatched FROM race_results
UNION ALL SELECT 'race_calendar', count(*), 0 FROM race_calendar
UNION ALL SELECT 'driver_roster', count(*), 0 FROM driver_roster
UNION ALL SELECT 'team_roster', count(*), 0 FROM team_roster
"""
    # The full refresh: marts over the loaded tables, whose race keys include the feed.
    loaded = {"drivers": "driver_roster", "constructors": "team_roster", "races": "race_calendar",
              "results": "race_results"}
    with_loaded = "WITH " + ",\n".join(f"{table} AS ({ingest_sql[e].strip()})" for e, table in loaded.items())
    refresh_parts = {e: f"SELECT * FROM {table}" for e, table in loaded.items()}
    refresh_parts.update(mart_sql)
    refresh_parts["driver_points_progression"] = """
SELECT r.driver_id FROM race_results r
JOIN race_calendar c ON c.feed_id = r.feed_id AND c.race_id = r.race_id
JOIN driver_roster d ON d.driver_id = r.driver_id"""
    full_refresh_sql = with_loaded + "\n" + _counts_sql("dataset", refresh_parts)
    return {
        "ingest_refresh": ingest_refresh_sql,
        "refresh_marts": _counts_sql("mart", mart_sql),
        "full_refresh": full_refresh_sql,
        "publish_views": _counts_sql("dataset", view_sql),
        "export_raw_tables_csv": export_sql,
    }


_SQL = _build_sql()
INGEST_REFRESH_SQL = _SQL["ingest_refresh"]
REFRESH_MARTS_SQL = _SQL["refresh_marts"]
FULL_REFRESH_SQL = _SQL["full_refresh"]
PUBLISH_VIEWS_SQL = _SQL["publish_views"]
EXPORT_RAW_TABLES_CSV_SQL = _SQL["export_raw_tables_csv"]
