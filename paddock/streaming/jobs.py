"""Incremental jobs on Structured Streaming.

Each job reads landed files as a stream, turns every micro-batch into keyed
rows and adds them to a Parquet table with ``write_batch``.  Progress (which
files were read) and any aggregation state live in the checkpoint folder,
so a stopped job resumes where it left off; a micro-batch replayed after a
failure replaces its own rows and changes nothing else.

* ``ingest_drivers_stream`` / ``ingest_results_stream``: keep-first upserts
  whose table always equals the batch loader over the documents read so far
  -- a late document for an earlier season replaces the rows it wins.
* ``driver_standings_stream``: running all-time standings; Spark keeps the
  per-driver sums as streaming state and each batch replaces the changed
  drivers' rows.
* ``feed_arrivals_stream``: documents per entity, fetch day and season, with
  no watermark, so a document landing long after its day still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans.ingest import CANDIDATES, KEYS, ORDERS
from paddock.sources import schemas
from paddock.sources.feed import DEFAULT_SEASONS, usable_flag
from paddock.streaming.upsert import read_keyed, write_batch

DRIVER_COLUMNS = [f.name for f in schemas.DRIVERS.fields]
ARRIVAL_KEYS = ["entity", "fetch_date", "season"]
RESULT_COLUMNS = ["feed_id"] + [f.name for f in schemas.RESULTS.fields]


def as_glob(path: str) -> str:
    """A glob naming exactly ``path``, so a single file can be streamed like a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(as_glob(path))


def start_stream(df: DataFrame, handler, checkpoint: str, output_mode: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _ingest_stream(entity: str, spark: SparkSession, source: str, table: str, checkpoint: str,
                   seasons, files_per_batch, once) -> StreamingQuery:
    docs = read_stream(spark, source, schemas.FEED_DOCUMENTS, files_per_batch)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_batch(CANDIDATES[entity](batch, seasons), epoch_id, table, KEYS[entity], ORDERS[entity])

    return start_stream(docs, merge, checkpoint, "append", once)


def ingest_drivers_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          seasons=DEFAULT_SEASONS, files_per_batch: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Upsert drivers from landed documents as they arrive (keep-first by season, doc, position)."""
    return _ingest_stream("drivers", spark, source, table, checkpoint, seasons, files_per_batch, once)


def ingest_results_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          seasons=DEFAULT_SEASONS, files_per_batch: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Merge results from landed documents as they arrive, keyed by (feed_id, result_id)."""
    return _ingest_stream("results", spark, source, table, checkpoint, seasons, files_per_batch, once)


def ingested_drivers(spark: SparkSession, table: str) -> DataFrame:
    """The drivers table kept by ``ingest_drivers_stream``."""
    return _stored(spark, table, "drivers", DRIVER_COLUMNS, schemas.DRIVERS)


def ingested_results(spark: SparkSession, table: str) -> DataFrame:
    """The results table kept by ``ingest_results_stream``."""
    return _stored(spark, table, "results", RESULT_COLUMNS, schemas.INGESTED_RESULTS)


def _stored(spark: SparkSession, table: str, entity: str, columns: list[str], schema) -> DataFrame:
    current = read_keyed(spark, table, KEYS[entity], ORDERS[entity])
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*columns)


def driver_standings_stream(spark: SparkSession, source: str, drivers: DataFrame, table: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            once: bool = True) -> StreamingQuery:
    """Keep all-time standings of the drivers in ``drivers`` current as results land.

    Sums per driver id are streaming state; each micro-batch brings the
    drivers whose totals changed, which are labelled from the roster and
    replace their rows in the table.  Unknown drivers stay in the state; one
    who joins the roster later appears with the next result they score.
    """
    results = read_stream(spark, source, schemas.RESULTS, files_per_batch)
    totals = results.groupBy("driver_id").agg(
        F.sum("points").alias("total_points"), F.count(F.lit(1)).alias("races_entered"))
    roster = drivers.select("driver_id", "forename", "surname")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        known = batch.join(roster, "driver_id", "inner").select(
            "driver_id", "forename", "surname", "total_points", "races_entered")
        write_batch(known, epoch_id, table, ["driver_id"])

    return start_stream(totals, merge, checkpoint, "update", once)


def driver_standings_table(spark: SparkSession, table: str) -> DataFrame:
    current = read_keyed(spark, table, ["driver_id"])
    if current is None:
        return spark.createDataFrame(
            [], "driver_id string, forename string, surname string, total_points double, races_entered bigint")
    return current.select("driver_id", "forename", "surname", "total_points", "races_entered").orderBy(
        F.desc_nulls_last("total_points"), "driver_id")


def feed_arrivals_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Count landed documents per (entity, fetch day, season) as they arrive.

    No watermark: a document fetched long ago but landing late still adds to
    its day.  The state holds one small row per (entity, day, season).
    """
    docs = read_stream(spark, source, schemas.FEED_DOCUMENTS, files_per_batch)
    counts = (docs.select("entity", F.to_date("fetched_at").alias("fetch_date"), "season",
                          usable_flag().alias("usable"))
              .groupBy("entity", "fetch_date", "season")
              .agg(F.count(F.lit(1)).alias("documents"), F.count(F.when(F.col("usable"), 1)).alias("usable")))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_batch(batch, epoch_id, table, ARRIVAL_KEYS)

    return start_stream(counts, merge, checkpoint, "update", once)


def feed_arrivals_table(spark: SparkSession, table: str) -> DataFrame:
    """Daily arrivals from the table kept by ``feed_arrivals_stream``."""
    current = read_keyed(spark, table, ARRIVAL_KEYS)
    if current is None:
        return spark.createDataFrame(
            [], "entity string, fetch_date date, documents bigint, usable bigint, seasons bigint")
    return current.groupBy("entity", "fetch_date").agg(
        F.sum("documents").cast("long").alias("documents"), F.sum("usable").cast("long").alias("usable"),
        F.count(F.lit(1)).alias("seasons"))


def _arrivals_sql() -> str:
    from paddock.plans.quality import _USABLE_SQL

    return f"""
SELECT entity, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS documents,
       count(*) FILTER (WHERE {_USABLE_SQL}) AS usable, count(DISTINCT season) AS seasons
FROM feed_documents GROUP BY entity, CAST(fetched_at AS DATE)
"""


FEED_ARRIVALS_DAILY_SQL = _arrivals_sql()
