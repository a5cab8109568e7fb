"""Declared schemas of the racing tables and of the landed feed documents.

Every table is read under one of these schemas, so no scan ever infers types
and every job sees the same column types whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESULTS = T.StructType(
    [
        T.StructField("result_id", T.StringType()),
        T.StructField("race_id", T.LongType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("constructor_id", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("position_text", T.StringType()),
        T.StructField("position_order", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

RACES = T.StructType(
    [
        T.StructField("race_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuit_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

DRIVERS = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("dateOfBirth", T.DateType()),
        T.StructField("nationality", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("constructor_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
    ]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Tables written by the loading job carry the feed they came from, because
# race ids (season * 100 + round) repeat across championships.
INGESTED_RACES = T.StructType([T.StructField("feed_id", T.LongType())] + [
    T.StructField("race_id", T.IntegerType()) if f.name == "race_id" else f for f in RACES.fields
])
INGESTED_RESULTS = T.StructType([T.StructField("feed_id", T.LongType())] + [
    T.StructField("race_id", T.IntegerType()) if f.name == "race_id" else f for f in RESULTS.fields
])


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# Payload schemas: every leaf of a feed document is a string; casts happen
# after flattening.  Keys not declared here are dropped by the parser.
DRIVER_ELEMENT = T.StructType(
    _strings(
        "driverId", "permanentNumber", "code", "url", "givenName", "familyName",
        "dateOfBirth", "nationality",
    )
)
CONSTRUCTOR_ELEMENT = T.StructType(_strings("constructorId", "url", "name", "nationality"))
RESULT_ELEMENT = T.StructType(
    _strings("number", "position", "positionText", "points", "grid", "laps", "status")
    + [
        T.StructField("Driver", T.StructType(_strings("driverId"))),
        T.StructField("Constructor", T.StructType(_strings("constructorId"))),
    ]
)
RACE_ELEMENT = T.StructType(
    _strings("season", "round", "raceName", "date")
    + [
        T.StructField("Circuit", T.StructType(_strings("circuitId"))),
        T.StructField("Results", T.ArrayType(RESULT_ELEMENT)),
    ]
)


def _envelope(table: str, array: str, element: T.StructType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(
                "MRData",
                T.StructType(
                    [T.StructField(table, T.StructType([T.StructField(array, T.ArrayType(element))]))]
                ),
            )
        ]
    )


# entity -> (schema of its body, path of its array inside the body)
PAYLOADS: dict[str, tuple[T.StructType, str]] = {
    "drivers": (_envelope("DriverTable", "Drivers", DRIVER_ELEMENT), "MRData.DriverTable.Drivers"),
    "constructors": (
        _envelope("ConstructorTable", "Constructors", CONSTRUCTOR_ELEMENT),
        "MRData.ConstructorTable.Constructors",
    ),
    "races": (_envelope("RaceTable", "Races", RACE_ELEMENT), "MRData.RaceTable.Races"),
    "results": (_envelope("RaceTable", "Races", RACE_ELEMENT), "MRData.RaceTable.Races"),
}
