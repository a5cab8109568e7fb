"""Data checks over the results table, the rosters and the landed feed.

They count what the analytics silently absorb: NULLs, unclassified places,
orphan keys, repeated rows, result ids shared by different entries,
namesakes, the two disagreeing finishing rules, unusable documents and
re-fetched requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import count_if, full_name, is_classified, is_finished
from paddock.sources.feed import ENTITIES, usable_flag
from paddock.sources.tables import RacingTables


def _shared_id_rows(results: DataFrame) -> DataFrame:
    """Rows whose result_id occurs more than once -- the only rows that can repeat.

    Finding those ids moves one column; only their rows (a small share) are
    then grouped by every column.
    """
    shared = results.groupBy("result_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    return results.join(shared.select("result_id"), "result_id", "left_semi")


def _row_groups(results: DataFrame) -> DataFrame:
    """One row per distinct row among rows sharing a result_id (NULLs equal), with its count."""
    rows = _shared_id_rows(results)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))


def _per_result_id(results: DataFrame) -> DataFrame:
    return _row_groups(results).groupBy("result_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("driver_id").alias("drivers"))


def validate_results(t: RacingTables) -> DataFrame:
    """Rows of the results table failing each of nine checks (0 when none fail).

    Rows are counted per driver, team and race id before they meet the rosters,
    so a join sees one row for each id.  Both checks for repeats come from one
    grouping of the rows that share a result id.
    """
    r = t.results

    def unknown(roster: DataFrame, key: list[str], check: str, **row_checks: Column) -> DataFrame:
        counts = r.groupBy(*key).agg(F.count(F.lit(1)).alias(check), *[c.alias(n) for n, c in row_checks.items()])
        known = roster.select(*key).distinct().withColumn("_known", F.lit(True))
        return counts.join(known, key, "left").agg(
            F.sum(F.when(F.col("_known").isNull(), F.col(check))).alias(check), *[F.sum(n).alias(n) for n in row_checks])

    parts = [
        unknown(t.teams, ["constructor_id"], "unknown_team",
                null_points=count_if(F.col("points").isNull()),
                null_position=count_if(F.col("position").isNull()),
                position_mismatch=count_if(~F.col("position").eqNullSafe(F.col("position_order"))),
                unclassified=count_if(~is_classified())),
        unknown(t.drivers, ["driver_id"], "unknown_driver"),
        unknown(t.races, list(t.race_key), "unknown_race"),
        _per_result_id(r).agg(
            F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_row"),
            F.sum(F.when(F.col("distinct_rows") >= 2, F.col("rows"))).alias("shared_result_id")),
    ]
    checks = [part.unpivot([], part.columns, "check", "violations") for part in parts]
    return reduce(DataFrame.unionByName, checks).select(
        "check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


VALIDATE_RESULTS_SQL = """
WITH g AS (SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
                  position_order, points, laps, status, count(*) AS n
           FROM race_results GROUP BY ALL),
ids AS (SELECT result_id, sum(n) AS rows, count(*) AS distinct_rows FROM g GROUP BY result_id)
SELECT 'null_points' AS "check", count(*) FILTER (WHERE points IS NULL) AS violations FROM race_results
UNION ALL SELECT 'null_position', count(*) FILTER (WHERE position IS NULL) FROM race_results
UNION ALL SELECT 'position_mismatch', count(*) FILTER (WHERE position IS DISTINCT FROM position_order) FROM race_results
UNION ALL SELECT 'unclassified', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(position_text, '[0-9]+'), false)) FROM race_results
UNION ALL SELECT 'unknown_driver', count(*) FROM race_results WHERE driver_id NOT IN (SELECT driver_id FROM driver_roster)
UNION ALL SELECT 'unknown_team', count(*) FROM race_results WHERE constructor_id NOT IN (SELECT constructor_id FROM team_roster)
UNION ALL SELECT 'unknown_race', count(*) FROM race_results WHERE race_id NOT IN (SELECT race_id FROM race_calendar)
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'shared_result_id', CAST(coalesce(sum(rows) FILTER (WHERE distinct_rows >= 2), 0) AS BIGINT) FROM ids
"""


def duplicate_result_ids(t: RacingTables) -> DataFrame:
    """Result ids on more than one row, with rows, distinct rows and drivers."""
    return _per_result_id(t.results).where(F.col("rows") > 1).select(
        "result_id", F.col("rows").cast("long"), "distinct_rows", "drivers")


DUPLICATE_RESULT_IDS_SQL = """
WITH g AS (SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
                  position_order, points, laps, status, count(*) AS n
           FROM race_results GROUP BY ALL)
SELECT result_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT driver_id) AS drivers
FROM g GROUP BY result_id HAVING sum(n) > 1
"""


def namesake_drivers(t: RacingTables) -> DataFrame:
    """Display names held by two or more driver ids, which the dashboard merges."""
    named = t.drivers.select("driver_id", full_name().alias("driver")).where(F.col("driver").isNotNull())
    return (named.groupBy("driver").agg(F.count(F.lit(1)).alias("ids"),
                                        F.array_sort(F.collect_list("driver_id")).alias("driver_ids"))
            .where(F.col("ids") >= 2))


NAMESAKE_DRIVERS_SQL = """
SELECT forename || ' ' || surname AS driver, count(*) AS ids, list_sort(list(driver_id)) AS driver_ids
FROM driver_roster WHERE forename IS NOT NULL AND surname IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def finish_rule_disagreement(t: RacingTables) -> DataFrame:
    """Per team id: the processing job's 'classified' rule against the dashboard's 'finished' rule."""
    c, f = is_classified(), is_finished()
    return t.results.groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), count_if(c).alias("classified"), count_if(f).alias("finished"),
        count_if(c & ~f).alias("classified_not_finished"), count_if(f & ~c).alias("finished_not_classified"))


_CLS = "coalesce(regexp_full_match(position_text, '[0-9]+'), false)"
_FIN = "coalesce(lower(status) LIKE '%finished%' OR lower(status) LIKE '%x lap%', false)"

FINISH_RULE_DISAGREEMENT_SQL = f"""
SELECT constructor_id, count(*) AS entries, count(*) FILTER (WHERE {_CLS}) AS classified,
       count(*) FILTER (WHERE {_FIN}) AS finished,
       count(*) FILTER (WHERE {_CLS} AND NOT {_FIN}) AS classified_not_finished,
       count(*) FILTER (WHERE {_FIN} AND NOT {_CLS}) AS finished_not_classified
FROM race_results GROUP BY constructor_id
"""


def bad_document_report(feed: DataFrame) -> DataFrame:
    """Landed documents per entity and season, with unusable bodies and failed fetches."""
    return feed.withColumn("_usable", usable_flag()).groupBy("entity", "season").agg(
        F.count(F.lit(1)).alias("documents"), count_if(~F.col("_usable")).alias("skipped"),
        count_if(F.col("http_status") != 200).alias("failed_fetches"))


def late_documents(feed: DataFrame) -> DataFrame:
    """Documents fetched after their season had ended, per entity and season.

    A document is late when it was fetched after 31 December of its season;
    ``max_days_late`` is the largest number of days past that date (NULL
    when no document of the group is late).  Late fetches are how corrections
    reach past seasons, and what makes loading keep-first by season.
    """
    season_end = F.make_date(F.col("season"), F.lit(12), F.lit(31))
    days_late = F.datediff(F.to_date("fetched_at"), season_end)
    return feed.groupBy("entity", "season").agg(
        F.count(F.lit(1)).alias("documents"),
        count_if(days_late > 0).alias("late_documents"),
        F.max(F.when(days_late > 0, days_late)).alias("max_days_late"))


LATE_DOCUMENTS_SQL = """
SELECT entity, season, count(*) AS documents,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) > make_date(season, 12, 31)) AS late_documents,
       CAST(max(CASE WHEN CAST(fetched_at AS DATE) > make_date(season, 12, 31)
                     THEN CAST(fetched_at AS DATE) - make_date(season, 12, 31) END) AS INTEGER) AS max_days_late
FROM feed_documents GROUP BY entity, season
"""


def refetched_documents(feed: DataFrame) -> DataFrame:
    """Requests fetched more than once, with how many distinct bodies came back.

    Repeated requests are found from the small request columns first; only
    their documents' bodies are then shuffled to compare them byte for byte,
    so the large bodies of requests fetched once never move.
    """
    request = ["feed_id", "entity", "season", "page"]
    repeated = (feed.groupBy(*request).agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at")).where(F.col("fetches") > 1))
    bodies = (feed.join(repeated.select(*request), request, "left_semi")
              .groupBy(*request).agg(F.countDistinct("body").alias("distinct_bodies")))
    return repeated.join(bodies, request, "left").select(
        *request, "fetches", F.coalesce("distinct_bodies", F.lit(0)).cast("long").alias("distinct_bodies"),
        F.col("first_fetched_at").cast("timestamp"), F.col("last_fetched_at").cast("timestamp"))


REFETCHED_DOCUMENTS_SQL = """
SELECT feed_id, entity, season, page, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_documents GROUP BY feed_id, entity, season, page HAVING count(*) > 1
"""


_USABLE_SQL = """CASE WHEN NOT coalesce(json_valid(body), false) THEN false ELSE coalesce(CASE entity
      WHEN 'drivers' THEN json_type(json_extract(body, '$.MRData.DriverTable.Drivers')) = 'ARRAY'
      WHEN 'constructors' THEN json_type(json_extract(body, '$.MRData.ConstructorTable.Constructors')) = 'ARRAY'
      WHEN 'races' THEN json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
      WHEN 'results' THEN json_type(json_extract(body, '$.MRData.RaceTable.Races')) = 'ARRAY'
      ELSE false END, false) END"""

BAD_DOCUMENT_REPORT_SQL = f"""
SELECT entity, season, count(*) AS documents, count(*) FILTER (WHERE NOT {_USABLE_SQL}) AS skipped,
       count(*) FILTER (WHERE http_status <> 200) AS failed_fetches
FROM feed_documents GROUP BY entity, season
"""


def failed_requests(parsed: DataFrame) -> DataFrame:
    """Requests (feed_id, entity, season, page) none of whose parsed documents is usable."""
    usable = reduce(Column.__or__, [F.col(f"{e}_items").isNotNull() for e in ENTITIES])
    return (parsed.groupBy("feed_id", "entity", "season", "page").agg(F.max(usable).alias("_usable"))
            .where(~F.col("_usable")).drop("_usable"))


def load_gaps(races: DataFrame, results: DataFrame, failed: DataFrame) -> DataFrame:
    """Loaded races without results, and results of races that the calendar lacks.

    ``missing`` names the table without the race, and ``failed_requests`` counts the
    ``failed`` requests for it in the race's feed and season: 0 tells of a race that never
    had any, such as a cancelled one.
    """
    key = ["feed_id", "race_id"]
    gaps = (races.select(*key).distinct().withColumn("_races", F.lit(True))
            .join(results.select(*key).distinct().withColumn("_results", F.lit(True)), key, "full")
            .where("_races is null or _results is null"))
    gaps = gaps.select(*key, F.floor(F.col("race_id") / 100).cast("int").alias("season"),
                       F.when(F.col("_results").isNull(), "results").otherwise("races").alias("missing"))
    counts = failed.groupBy("feed_id", "season", F.col("entity").alias("missing")).agg(F.count(F.lit(1)).alias("_failed"))
    return gaps.join(counts, ["feed_id", "season", "missing"], "left").select(
        *key, "season", "missing", F.coalesce("_failed", F.lit(0)).cast("long").alias("failed_requests"))


def judged_results(t: RacingTables) -> DataFrame:
    """Every distinct results row with its number of ``copies`` and the ``reasons`` it is broken for.

    Reasons stand in alphabetical order: null_points, null_position, position_mismatch
    (also when one place is NULL), shared_result_id (another row has the same id),
    unknown_driver, unknown_race and unknown_team.  A clean row has none.
    """
    columns = t.results.columns
    place = F.coalesce("result_id", F.lit("")).alias("_place")
    # dealt by result id, equal rows and rows with one id already lie together: whole rows move once
    rows = (t.results.select(place, *columns).repartition("_place")
            .groupBy("_place", *columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("_place", "result_id"))))
    unknown = {}
    for roster, key, name in ((t.drivers, ["driver_id"], "unknown_driver"), (t.races, list(t.race_key), "unknown_race"),
                              (t.teams, ["constructor_id"], "unknown_team")):
        ids = t.results.select(*key).distinct().join(roster.select(*key), key, "left_anti")
        found = t.results.select(place, *key).join(ids, key, "left_semi")
        rows = rows.join(found.groupBy("_place").agg(F.collect_set(F.struct(*key)).alias(name)), "_place", "left")
        missing = reduce(Column.__or__, [F.col(k).isNull() for k in key])
        unknown[name] = missing | F.coalesce(F.array_contains(name, F.struct(*key)), F.lit(False))
    reasons = {
        "null_points": F.col("points").isNull(), "null_position": F.col("position").isNull(),
        "position_mismatch": ~F.col("position").eqNullSafe(F.col("position_order")),
        "shared_result_id": F.col("result_id").isNotNull() & (F.col("_rows") > 1), **unknown}
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in reasons.items()]))
    return rows.select(*columns, "copies", found.alias("reasons"))


QUARANTINE_RESULTS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM race_results GROUP BY ALL)
SELECT *, list_filter([
  CASE WHEN points IS NULL THEN 'null_points' END,
  CASE WHEN position IS NULL THEN 'null_position' END,
  CASE WHEN position IS DISTINCT FROM position_order THEN 'position_mismatch' END,
  CASE WHEN result_id IN (SELECT result_id FROM r GROUP BY result_id HAVING count(*) > 1) THEN 'shared_result_id' END,
  CASE WHEN driver_id NOT IN (SELECT driver_id FROM driver_roster WHERE driver_id IS NOT NULL) THEN 'unknown_driver' END,
  CASE WHEN race_id NOT IN (SELECT race_id FROM race_calendar WHERE race_id IS NOT NULL) THEN 'unknown_race' END,
  CASE WHEN constructor_id NOT IN (SELECT constructor_id FROM team_roster WHERE constructor_id IS NOT NULL) THEN 'unknown_team' END
], lambda x: x IS NOT NULL) AS reasons FROM r
"""
