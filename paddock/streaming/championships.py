"""Championship tables kept current while documents land.

A late document can take points back: it may win a result's key from the document
that was counted before, and then another driver has the place.  Totals that only grow
cannot follow that, so each micro-batch stores its results, then works out anew the
championships that it touches, and no others, from all results stored for them.  A
reader takes each championship as its latest micro-batch left it.

Results are stored by season, so a batch reads the seasons that it touches.  Names are
joined when reading: one that lands after its results, or changes, needs no rewriting.
A batch replayed after a stop replaces its own folders and finds the same.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.functions.columns import UNKNOWN_DRIVER, driver_label
from paddock.operators.keep_first import keep_first
from paddock.plans.championships import CHAMPIONSHIP, championship_table, season_of
from paddock.plans.ingest import KEYS, ORDERS, driver_candidates, result_candidates
from paddock.sources import schemas
from paddock.sources.feed import DEFAULT_SEASONS
from paddock.streaming.jobs import ingested_drivers, read_stream, start_stream
from paddock.streaming.upsert import EPOCH, write_batch

# the order columns that decide which document wins a result, and what a table is made of
RESULTS = ("season int, doc_id bigint, race_pos int, result_pos int, feed_id bigint, result_id string, race_id int, "
           f"driver_id string, points double, position int, {EPOCH} bigint, year int")
TABLE = ("feed_id bigint, season int, driver_id string, entries bigint, points double, wins bigint, rank int, "
         f"{EPOCH} bigint")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def championship_stream(spark: SparkSession, source: str, table: str, checkpoint: str, seasons=DEFAULT_SEASONS,
                        files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep every championship's table current as documents land under ``source``."""
    docs = read_stream(spark, source, schemas.FEED_DOCUMENTS, files_per_batch)

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        write_batch(driver_candidates(batch, seasons), epoch, f"{table}/drivers", KEYS["drivers"], ORDERS["drivers"])
        landed = keep_first(result_candidates(batch, seasons), KEYS["results"], ORDERS["results"])
        names = [name.split()[0] for name in RESULTS.split(", ")[:-2]]
        (landed.select(*names, season_of().alias("year")).write.mode("overwrite").partitionBy("year")
         .parquet(f"{table}/results/{EPOCH}={epoch}"))

        stored = _stored(session, f"{table}/results", RESULTS)
        touched = stored.where(F.col(EPOCH) == epoch).select("feed_id", "year").distinct()
        years = [row["year"] for row in touched.select("year").distinct().collect()]  # a few dozen at most
        rows = stored.where(F.col("year").isin(years)).join(touched, ["feed_id", "year"], "left_semi").drop(EPOCH, "year")
        championship_table(keep_first(rows, KEYS["results"], ORDERS["results"])).write.mode("overwrite").parquet(
            f"{table}/standings/{EPOCH}={epoch}")

    return start_stream(docs, merge, checkpoint, "append", once)


def current_championships(spark: SparkSession, table: str) -> DataFrame:
    """The tables as of the last micro-batch, with drivers' names; 'Unknown Driver' where a part is missing."""
    rows = _stored(spark, f"{table}/standings", TABLE)
    latest = rows.groupBy(*CHAMPIONSHIP).agg(F.max(EPOCH).alias(EPOCH))
    names = ingested_drivers(spark, f"{table}/drivers").select("driver_id", driver_label().alias("driver"))
    return (rows.join(latest, [*CHAMPIONSHIP, EPOCH], "left_semi").join(names, "driver_id", "left")
            .select(*CHAMPIONSHIP, "driver_id", F.coalesce("driver", F.lit(UNKNOWN_DRIVER)).alias("driver"), "entries",
                    "points", "wins", "rank"))
