"""What changed between landed documents: drivers' details over the seasons, and corrected results.

Loading keeps the first element of each key.  These tables show what that leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.keep_first import keep_first
from paddock.plans.ingest import driver_candidates, result_elements

DETAILS = ["number", "code", "forename", "surname", "nationality"]

# compared field -> where a result element has it
RESULT_FIELDS = {"constructorId": "Constructor.constructorId"} | {
    name: name for name in ("number", "grid", "position", "positionText", "points", "laps", "status")}


def driver_history(feed: DataFrame) -> DataFrame:
    """Stretches of seasons in which a driver's number, code, name and nationality stayed the same.

    In each season the first document's details count.  A season without the driver does
    not end a stretch; details that change back begin a new one.  ``seasons`` counts those
    with the driver in them, and ``is_current`` marks each driver's last stretch.
    """
    rows = driver_candidates(feed, seasons=None).where("driver_id is not null")
    yearly = keep_first(rows.select("driver_id", "season", "doc_id", "pos", *DETAILS), ["driver_id", "season"], ["doc_id", "pos"])
    career = Window.partitionBy("driver_id").orderBy("season")
    details = F.struct(*DETAILS)
    begins = F.lag("season").over(career).isNull() | ~details.eqNullSafe(F.lag(details).over(career))
    stretches = yearly.withColumn("_begins", begins.cast("int")).withColumn("_stretch", F.sum("_begins").over(career))
    out = stretches.groupBy("driver_id", "_stretch").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count(F.lit(1)).alias("seasons"),
        *[F.first(c).alias(c) for c in DETAILS])
    last = F.max("_stretch").over(Window.partitionBy("driver_id"))
    return out.select("driver_id", "first_season", "last_season", "seasons", *DETAILS,
                      (F.col("_stretch") == last).alias("is_current"))


DRIVER_HISTORY_SQL = """
WITH docs AS (
  SELECT doc_id, season, CAST(json_extract(body, '$.MRData.DriverTable.Drivers') AS JSON[]) AS items
  FROM feed_documents
  WHERE entity = 'drivers' AND json_valid(body)
    AND json_type(json_extract(body, '$.MRData.DriverTable.Drivers')) = 'ARRAY'),
el AS (SELECT doc_id, season, unnest(generate_series(1, len(items))) AS pos, unnest(items) AS e FROM docs),
yearly AS (
  SELECT e->>'driverId' AS driver_id, season, CAST(e->>'permanentNumber' AS INTEGER) AS number, e->>'code' AS code,
         e->>'givenName' AS forename, e->>'familyName' AS surname, e->>'nationality' AS nationality
  FROM el WHERE e->>'driverId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e->>'driverId', season ORDER BY doc_id, pos) = 1),
marked AS (
  SELECT *, CASE WHEN (number, code, forename, surname, nationality) IS NOT DISTINCT FROM
                      lag((number, code, forename, surname, nationality)) OVER (PARTITION BY driver_id ORDER BY season)
            THEN 0 ELSE 1 END AS begins FROM yearly),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY driver_id ORDER BY season) AS stretch FROM marked)
SELECT driver_id, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons,
       any_value(number) AS number, any_value(code) AS code, any_value(forename) AS forename,
       any_value(surname) AS surname, any_value(nationality) AS nationality,
       stretch = max(stretch) OVER (PARTITION BY driver_id) AS is_current
FROM numbered GROUP BY driver_id, stretch
"""


def result_corrections(feed: DataFrame) -> DataFrame:
    """Fields of a result whose text differs between its first and its last document.

    A result is a driver's in one round of a feed's season; where a document holds it
    repeatedly, the earliest counts.  Texts are compared as written, and an absent field
    is NULL.  What changed and changed back gives no row.
    """
    x = F.col("x")
    fields = F.struct(*[x[path.split(".")[0]][path.split(".")[1]].alias(name) if "." in path else x[path].alias(name)
                        for name, path in RESULT_FIELDS.items()])
    rows = result_elements(feed, seasons=None).select(
        "feed_id", F.col("r.season").try_cast("int").alias("season"), F.col("r.round").try_cast("int").alias("round"),
        x["Driver"]["driverId"].alias("driver_id"), "doc_id", "race_pos", "result_pos", fields.alias("fields"))
    first = F.struct("doc_id", "race_pos", "result_pos", "fields")
    last = F.struct("doc_id", -F.col("race_pos"), -F.col("result_pos"), "fields")
    key = ["feed_id", "season", "round", "driver_id"]
    both = (rows.dropna(subset=key).groupBy(*key).agg(F.min(first).alias("first"), F.max(last).alias("last"))
            .where("first.doc_id < last.doc_id"))
    compared = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"first.fields.{name}").alias("first_value"),
                 F.col(f"last.fields.{name}").alias("last_value")) for name in RESULT_FIELDS]))
    return (both.select(*key, compared.alias("c"), F.col("first.doc_id").alias("first_doc_id"),
                        F.col("last.doc_id").alias("last_doc_id"))
            .select(*key, "c.*", "first_doc_id", "last_doc_id").where(~F.col("first_value").eqNullSafe(F.col("last_value"))))


RESULT_CORRECTIONS_SQL = """
WITH docs AS (
  SELECT doc_id, feed_id, CAST(json_extract(body, '$.MRData.RaceTable.Races') AS JSON[]) AS items
  FROM feed_documents
  WHERE entity = 'results' AND json_valid(body)
    AND json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'),
races AS (SELECT doc_id, feed_id, unnest(generate_series(1, len(items))) AS race_pos, unnest(items) AS r FROM docs),
results AS (
  SELECT doc_id, feed_id, race_pos, r, unnest(generate_series(1, len(CAST(r->'Results' AS JSON[])))) AS result_pos,
         unnest(CAST(r->'Results' AS JSON[])) AS x FROM races),
ranked AS (
  SELECT feed_id, CAST(r->>'season' AS INTEGER) AS season, CAST(r->>'round' AS INTEGER) AS round,
         x->'Driver'->>'driverId' AS driver_id, doc_id, x,
         row_number() OVER (PARTITION BY feed_id, CAST(r->>'season' AS INTEGER), CAST(r->>'round' AS INTEGER),
                            x->'Driver'->>'driverId' ORDER BY doc_id, race_pos, result_pos) AS from_first,
         row_number() OVER (PARTITION BY feed_id, CAST(r->>'season' AS INTEGER), CAST(r->>'round' AS INTEGER),
                            x->'Driver'->>'driverId' ORDER BY doc_id DESC, race_pos, result_pos) AS from_last
  FROM results),
fields AS (
  SELECT a.feed_id, a.season, a.round, a.driver_id, f.field, a.doc_id AS first_doc_id, b.doc_id AS last_doc_id,
         CASE f.field WHEN 'constructorId' THEN a.x->'Constructor'->>'constructorId' ELSE a.x->>f.field END AS first_value,
         CASE f.field WHEN 'constructorId' THEN b.x->'Constructor'->>'constructorId' ELSE b.x->>f.field END AS last_value
  FROM ranked a JOIN ranked b USING (feed_id, season, round, driver_id),
       (VALUES ('constructorId'), ('number'), ('grid'), ('position'), ('positionText'), ('points'), ('laps'), ('status')) f(field)
  WHERE a.from_first = 1 AND b.from_last = 1 AND a.doc_id < b.doc_id)
SELECT feed_id, season, round, driver_id, field, first_value, last_value, first_doc_id, last_doc_id
FROM fields WHERE first_value IS DISTINCT FROM last_value
"""
