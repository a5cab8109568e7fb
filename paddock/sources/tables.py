"""Loading the four racing tables (and the landed feed) under declared schemas.

The flat tables are a results fact plus three dimensions.  Every loader reads
with a declared schema and returns lazy DataFrames, so the plans that use
them prune columns and push filters into the scan.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import share_package
from paddock.sources import schemas

# file stem of each table in a folder of flat tables
FLAT_LAYOUT = {
    "results": "race_results",
    "races": "race_calendar",
    "drivers": "driver_roster",
    "teams": "team_roster",
}

# file stem of each table written by the loading job
RAW_LAYOUT = {
    "results": "results",
    "races": "races",
    "drivers": "drivers",
    "teams": "constructors",
}

SCHEMAS = {
    "results": schemas.RESULTS,
    "races": schemas.RACES,
    "drivers": schemas.DRIVERS,
    "teams": schemas.TEAMS,
}

INGESTED_SCHEMAS = {
    "results": schemas.INGESTED_RESULTS,
    "races": schemas.INGESTED_RACES,
    "drivers": schemas.DRIVERS,
    "teams": schemas.TEAMS,
}


@dataclass(frozen=True)
class RacingTables:
    """The four raw tables every analytic is built from.

    ``race_key`` names the columns that identify a race: ``("race_id",)`` for
    the flat tables, ``("feed_id", "race_id")`` for tables loaded from several
    championship feeds, whose race ids repeat across feeds.
    """

    results: DataFrame
    races: DataFrame
    drivers: DataFrame
    teams: DataFrame
    race_key: tuple[str, ...] = ("race_id",)


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one table under a declared schema, as Parquet or header CSV."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        from paddock.sources.files import read_csv

        return read_csv(spark, path, schema)
    raise ValueError(f"unknown table format {fmt!r}")


def load_tables(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    layout: dict[str, str] | None = None,
    ingested: bool = False,
    missing_as_empty: bool = False,
) -> RacingTables:
    """Load the four racing tables from ``root``.

    ``layout`` maps each logical table to its file stem; the default is the
    flat layout (``race_results`` ...), and ``ingested=True`` switches to the
    layout and schemas of the tables the loading job writes.  With
    ``missing_as_empty`` a table that was never written reads as empty.
    """
    share_package(spark)
    if layout is None:
        layout = RAW_LAYOUT if ingested else FLAT_LAYOUT
    table_schemas = INGESTED_SCHEMAS if ingested else SCHEMAS
    suffix = ".parquet" if fmt == "parquet" else ""

    def one(name: str) -> DataFrame:
        try:
            return read_table(spark, f"{root}/{layout[name]}{suffix}", table_schemas[name], fmt)
        except AnalysisException as error:
            if not missing_as_empty or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], table_schemas[name])

    frames = {name: one(name) for name in ("results", "races", "drivers", "teams")}
    return RacingTables(race_key=("feed_id", "race_id") if ingested else ("race_id",), **frames)


def source_version(t: RacingTables) -> str:
    """A text that changes whenever a file of the four tables does."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = [df.select(file.alias("file")).distinct() for df in (t.results, t.races, t.drivers, t.teams)]
    total = reduce(DataFrame.union, files).agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(str(total).encode()).hexdigest()[:12]


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed documents, one row per fetched document."""
    share_package(spark)
    return spark.read.schema(schemas.FEED_DOCUMENTS).parquet(f"{root}/feed_documents.parquet")
