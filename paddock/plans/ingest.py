"""Flattening landed feed documents into the four raw tables.

Each entity is one scan of the documents -> ``posexplode`` of its array ->
projection and casts -> keep-first per key.  The first occurrence wins in
(season, doc_id, array position) order: the lowest season, then the earliest
fetch, then the element's place in the document.  A repeated key therefore
never depends on how the documents were split into files or tasks.

Races and results carry ``feed_id``: their keys (season * 100 + round, and
'<season>_<round>_<position>') restart in every championship feed.  Drivers
and teams are global.

Missing required fields fail the job (through ``raise_error``) the moment
any action evaluates the table, so a job that materialises every table
before writing writes nothing from a bad load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import (
    race_key, require, result_key, strict_date, strict_double, strict_int,
)
from paddock.operators.keep_first import keep_first
from paddock.sources.feed import DEFAULT_SEASONS, entity_documents

ORDER = ["season", "doc_id", "pos"]


def _elements(feed: DataFrame, entity: str, seasons) -> DataFrame:
    """The entity's array elements with their position, from raw or already parsed documents; nulls are left out."""
    parsed_col = f"{entity}_items"
    if parsed_col in feed.columns:
        docs = feed.where(F.col("entity") == entity).select("doc_id", "feed_id", "season",
                                                            F.col(parsed_col).alias("items"))
    else:
        docs = entity_documents(feed, entity, seasons)
    return docs.select("doc_id", "feed_id", "season", F.posexplode("items").alias("pos", "e")).where("e is not null")


def driver_candidates(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every driver element of the usable documents, with its (season, doc_id, pos) order."""
    e = F.col("e")
    return _elements(feed, "drivers", seasons).select(
        *ORDER,
        e.driverId.alias("driver_id"),
        strict_int(e.permanentNumber, "permanentNumber").alias("number"),
        e.code.alias("code"), e.url.alias("url"),
        e.givenName.alias("forename"), e.familyName.alias("surname"),
        strict_date(e.dateOfBirth, "dateOfBirth").alias("dateOfBirth"),
        e.nationality.alias("nationality"),
    )


def constructor_candidates(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every constructor element of the usable documents, with its order."""
    e = F.col("e")
    return _elements(feed, "constructors", seasons).select(
        *ORDER, e.constructorId.alias("constructor_id"), e.url.alias("url"), e.getField("name").alias("name"),
        e.nationality.alias("nationality"))


def race_candidates(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every race element of the usable calendars; season, round, name, date and circuit are required."""
    e = F.col("e")
    year = strict_int(require(e.season, "race without season"), "season")
    rnd = strict_int(require(e.getField("round"), "race without round"), "round")
    return _elements(feed, "races", seasons).select(
        *ORDER, "feed_id",
        race_key(year, rnd).cast("int").alias("race_id"), year.alias("year"), rnd.alias("round"),
        require(e.Circuit.circuitId, "race without Circuit.circuitId").alias("circuit_id"),
        require(e.raceName, "race without raceName").alias("name"),
        strict_date(require(e.date, "race without date"), "date").alias("date"),
    )


def result_elements(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every Races[].Results[] element ``x`` of the usable results documents, with its race ``r`` and its place."""
    races = _elements(feed, "results", seasons).select("season", "doc_id", "feed_id", F.col("pos").alias("race_pos"),
                                                       F.col("e").alias("r"))
    return races.select("season", "doc_id", "feed_id", "race_pos", "r",
                        F.posexplode(F.col("r.Results")).alias("result_pos", "x")).where("x is not null")


def result_candidates(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Every result of the usable results documents; all fields but number are required."""
    rows = result_elements(feed, seasons)
    r, x = F.col("r"), F.col("x")
    season_raw = require(r.season, "result race without season")
    round_raw = require(r.getField("round"), "result race without round")
    position_raw = require(x.position, "result without position")

    def need(field, name):
        return require(field, f"result without {name}")

    return rows.select(
        "season", "doc_id", "race_pos", "result_pos", "feed_id",
        result_key(season_raw, round_raw, position_raw).alias("result_id"),
        race_key(strict_int(season_raw, "season"), strict_int(round_raw, "round")).cast("int").alias("race_id"),
        need(x.Driver.driverId, "Driver.driverId").alias("driver_id"),
        need(x.Constructor.constructorId, "Constructor.constructorId").alias("constructor_id"),
        strict_int(x.number, "number").alias("number"),
        strict_int(need(x.grid, "grid"), "grid").alias("grid"),
        strict_int(position_raw, "position").alias("position"),
        need(x.positionText, "positionText").alias("position_text"),
        strict_int(position_raw, "position").alias("position_order"),
        strict_double(need(x.points, "points"), "points").alias("points"),
        strict_int(need(x.laps, "laps"), "laps").alias("laps"),
        need(x.status, "status").alias("status"),
    )


# key and keep-first order of each entity's table
KEYS = {"drivers": ["driver_id"], "constructors": ["constructor_id"], "races": ["feed_id", "race_id"],
        "results": ["feed_id", "result_id"]}
ORDERS = {"drivers": ORDER, "constructors": ORDER, "races": ORDER,
          "results": ["season", "doc_id", "race_pos", "result_pos"]}
CANDIDATES = {"drivers": driver_candidates, "constructors": constructor_candidates,
              "races": race_candidates, "results": result_candidates}


def _ingest(entity: str, feed: DataFrame, seasons) -> DataFrame:
    rows = CANDIDATES[entity](feed, seasons)
    return keep_first(rows, KEYS[entity], ORDERS[entity]).drop(*ORDERS[entity])


def ingest_drivers(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """One row per driver id from the drivers documents; first occurrence wins."""
    return _ingest("drivers", feed, seasons)


def ingest_constructors(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """One row per team id from the constructors documents; first occurrence wins."""
    return _ingest("constructors", feed, seasons)


def ingest_races(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """One row per (feed, race id) from the race calendars; first occurrence wins."""
    return _ingest("races", feed, seasons)


def ingest_results(feed: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """One row per (feed, result id) from the results documents; first occurrence wins.

    ``result_id`` is '<season>_<round>_<position>' from the raw strings, so a
    second entry given the same place loses to the first.
    """
    return _ingest("results", feed, seasons)


INGESTERS = {
    "drivers": ingest_drivers,
    "constructors": ingest_constructors,
    "races": ingest_races,
    "results": ingest_results,
}


def _documents_sql(entity: str, path: str) -> str:
    return f"""
WITH docs AS (
  SELECT doc_id, feed_id, season, CAST(json_extract(body, '{path}') AS JSON[]) AS items
  FROM feed_documents
  WHERE entity = '{entity}' AND season BETWEEN 2018 AND 2024 AND json_valid(body)
    AND json_type(json_extract(body, '{path}')) = 'ARRAY'),
el AS (SELECT doc_id, feed_id, season, unnest(generate_series(1, len(items))) AS pos, unnest(items) AS e
       FROM docs)
"""


INGEST_DRIVERS_SQL = _documents_sql("drivers", "$.MRData.DriverTable.Drivers") + """
SELECT driver_id, number, code, url, forename, surname, dateOfBirth, nationality FROM (
  SELECT e->>'driverId' AS driver_id, CAST(e->>'permanentNumber' AS INTEGER) AS number, e->>'code' AS code,
         e->>'url' AS url, e->>'givenName' AS forename, e->>'familyName' AS surname,
         CAST(e->>'dateOfBirth' AS DATE) AS dateOfBirth, e->>'nationality' AS nationality,
         row_number() OVER (PARTITION BY e->>'driverId' ORDER BY season, doc_id, pos) AS rn
  FROM el) s
WHERE rn = 1
"""

INGEST_CONSTRUCTORS_SQL = _documents_sql("constructors", "$.MRData.ConstructorTable.Constructors") + """
SELECT constructor_id, url, name, nationality FROM (
  SELECT e->>'constructorId' AS constructor_id, e->>'url' AS url, e->>'name' AS name,
         e->>'nationality' AS nationality,
         row_number() OVER (PARTITION BY e->>'constructorId' ORDER BY season, doc_id, pos) AS rn
  FROM el) s
WHERE rn = 1
"""

INGEST_RACES_SQL = _documents_sql("races", "$.MRData.RaceTable.Races") + """
SELECT feed_id, race_id, year, round, circuit_id, name, date FROM (
  SELECT feed_id, CAST(e->>'season' AS INTEGER) * 100 + CAST(e->>'round' AS INTEGER) AS race_id,
         CAST(e->>'season' AS INTEGER) AS year, CAST(e->>'round' AS INTEGER) AS round,
         e->'Circuit'->>'circuitId' AS circuit_id, e->>'raceName' AS name, CAST(e->>'date' AS DATE) AS date,
         row_number() OVER (PARTITION BY feed_id, CAST(e->>'season' AS INTEGER) * 100 + CAST(e->>'round' AS INTEGER)
                            ORDER BY season, doc_id, pos) AS rn
  FROM el) s
WHERE rn = 1
"""

INGEST_RESULTS_SQL = _documents_sql("results", "$.MRData.RaceTable.Races") + """,
res AS (SELECT doc_id, feed_id, season, pos AS race_pos, e AS r,
               unnest(generate_series(1, len(CAST(e->'Results' AS JSON[])))) AS result_pos,
               unnest(CAST(e->'Results' AS JSON[])) AS x
        FROM el)
SELECT feed_id, result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
       position_order, points, laps, status FROM (
  SELECT feed_id, (r->>'season') || '_' || (r->>'round') || '_' || (x->>'position') AS result_id,
         CAST(r->>'season' AS INTEGER) * 100 + CAST(r->>'round' AS INTEGER) AS race_id,
         x->'Driver'->>'driverId' AS driver_id, x->'Constructor'->>'constructorId' AS constructor_id,
         CAST(x->>'number' AS INTEGER) AS number, CAST(x->>'grid' AS INTEGER) AS grid,
         CAST(x->>'position' AS INTEGER) AS position, x->>'positionText' AS position_text,
         CAST(x->>'position' AS INTEGER) AS position_order, CAST(x->>'points' AS DOUBLE) AS points,
         CAST(x->>'laps' AS INTEGER) AS laps, x->>'status' AS status,
         row_number() OVER (PARTITION BY feed_id, (r->>'season') || '_' || (r->>'round') || '_' || (x->>'position')
                            ORDER BY season, doc_id, race_pos, result_pos) AS rn
  FROM res) s
WHERE rn = 1
"""
