"""Landed feed documents: parsing bodies, telling usable ones apart, season range.

A document is one fetched response of the results feed.  Its body is parsed
with ``from_json`` under the entity's declared payload schema: a body that
is NULL, blank, HTML, truncated, ``{}`` or lacks the entity's array parses
to a NULL array and is *unusable* -- it adds no rows and is counted instead
of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.sources.schemas import PAYLOADS

# Seasons the loading job takes, inclusive.
DEFAULT_SEASONS = (2018, 2024)

ENTITIES = ("drivers", "constructors", "races", "results")


def _only_value(body: Column, schema: T.StructType, path: str) -> Column:
    """What lies at ``path`` in a body that is one JSON object and nothing else.

    The parser stops after the first value, so the body is parsed as the only
    element of an array: text after the object then makes it unusable.
    """
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema), {"mode": "PERMISSIVE"})
    out = F.when(F.size(alone) == 1, alone.getItem(0))
    for part in path.split("."):
        out = out.getField(part)
    return out


def _objects(texts: Column, element: T.StructType) -> Column:
    """The JSON objects among an array's elements, each parsed on its own; anything else is left out."""
    nested = {f.name: f.dataType for f in element.fields if isinstance(f.dataType, T.ArrayType)}
    outer = T.StructType([T.StructField(f.name, T.ArrayType(T.StringType()) if f.name in nested else f.dataType)
                          for f in element.fields])

    def parsed(text: Column) -> Column:
        found = F.from_json(text, outer)
        if not nested:
            return found
        return F.struct(*[(_objects(found[name], nested[name].elementType) if name in nested else found[name]).alias(name)
                          for name in element.names])

    return F.transform(F.filter(texts, lambda text: text.startswith("{")), parsed)


def element_texts(entity: str, body: str | Column = "body") -> Column:
    """The elements of the entity's array as JSON texts (strings without their quotes); NULL when unusable."""
    path = PAYLOADS[entity][1]
    texts = T.ArrayType(T.StringType())
    for part in reversed(path.split(".")):
        texts = T.StructType([T.StructField(part, texts)])
    return _only_value(F.col(body) if isinstance(body, str) else body, texts, path)


def entity_array(entity: str, body: str | Column = "body") -> Column:
    """The entity's array parsed from a document body; NULL when unusable.

    One element that is not an object makes the parser reject the whole array.
    Such an array is parsed again element by element, and its objects stay; so are
    the results within a race.
    """
    schema, path = PAYLOADS[entity]
    body = F.col(body) if isinstance(body, str) else body
    element = schema
    for part in path.split("."):
        element = element[part].dataType
    whole = _only_value(body, schema, path)
    one_by_one = _objects(element_texts(entity, body), element.elementType)
    if entity == "results":
        # the parser leaves NULL where it rejected a race's results; inside transform, ``whole`` is parsed once
        whole = F.transform(F.array(whole), lambda races: F.when(
            F.exists(races, lambda race: race["Results"].isNull()), one_by_one).otherwise(races))[0]
    return F.coalesce(whole, one_by_one)


def usable_flag(entity: str | Column = "entity", body: str | Column = "body") -> Column:
    """True when the body parses as JSON holding the array of the row's entity."""
    entity = F.col(entity) if isinstance(entity, str) else entity
    branches = None
    for name in ENTITIES:
        test = entity_array(name, body).isNotNull()
        branches = F.when(entity == name, test) if branches is None else branches.when(entity == name, test)
    return F.coalesce(branches.otherwise(F.lit(False)), F.lit(False))


def in_seasons(seasons: tuple[int, int] | None) -> Column:
    """Filter on the request season (pushed into the Parquet scan)."""
    if seasons is None:
        return F.lit(True)
    lo, hi = seasons
    return F.col("season").between(lo, hi)


def entity_documents(feed: DataFrame, entity: str, seasons: tuple[int, int] | None = DEFAULT_SEASONS) -> DataFrame:
    """Documents of one entity in the season range, with ``items`` (NULL when unusable)."""
    return (feed.where((F.col("entity") == entity) & in_seasons(seasons))
            .select("doc_id", "feed_id", "season", entity_array(entity).alias("items")))


def read_landed_files(spark, root: str, feed_id: int = 0) -> DataFrame:
    """Documents landed as one JSON file each, as ``<root>/<entity>/season=<year>/<name>.json``.

    Returns the feed-document shape, so every loader takes either source.
    Each file is one document (``wholetext``); its modification time is its
    fetch time, and ``doc_id`` (microseconds of that time) orders later
    fetches after earlier ones.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.json").text(root))
    path, mtime = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    return files.select(
        F.unix_micros(mtime).alias("doc_id"),
        F.lit(feed_id).cast("long").alias("feed_id"),
        F.regexp_extract(path, r"/([^/]+)/season=[0-9]+/[^/]+$", 1).alias("entity"),
        F.regexp_extract(path, r"/season=([0-9]+)/", 1).cast("int").alias("season"),
        F.lit(1).alias("page"),
        F.to_timestamp_ntz(F.date_format(mtime, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def parse_documents(feed: DataFrame, seasons: tuple[int, int] | None = DEFAULT_SEASONS) -> DataFrame:
    """One pass over the bodies: each document with its entity's parsed array.

    Column ``<entity>_items`` holds the array for documents of that entity
    (NULL when unusable) and NULL for the others.  Only the declared fields
    survive the parse, so the result is much smaller than the bodies, and
    a loading job that needs every entity reads the bodies once.
    """
    items = [F.when(F.col("entity") == e, entity_array(e)).alias(f"{e}_items") for e in ENTITIES]
    return feed.where(in_seasons(seasons)).select("doc_id", "feed_id", "entity", "season", "page", *items)


def parsed_counts(parsed: DataFrame) -> DataFrame:
    """Per entity: documents and unusable documents among parsed documents."""
    usable = F.lit(False)
    for e in ENTITIES:
        usable = usable | F.col(f"{e}_items").isNotNull()
    return parsed.groupBy("entity").agg(F.count(F.lit(1)).alias("documents"),
                                        F.count(F.when(~usable, 1)).alias("skipped"))


def document_counts(feed: DataFrame, seasons: tuple[int, int] | None = DEFAULT_SEASONS) -> DataFrame:
    """Per entity in the season range: documents read and documents skipped as unusable."""
    return (feed.where(in_seasons(seasons)).withColumn("_usable", usable_flag())
            .groupBy("entity").agg(F.count(F.lit(1)).alias("documents"),
                                   F.count(F.when(~F.col("_usable"), 1)).alias("skipped")))
