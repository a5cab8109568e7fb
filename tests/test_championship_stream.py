"""Live championship tables: after every landing they equal a batch run over what has landed."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import championships, ingest
from paddock.sources import schemas
from paddock.streaming import championships as live
from tests.conftest import rows_of
from tests.feed_docs import drivers_doc, race, races_doc, result
from tests.test_streaming import land


def _batch(spark, landing: str):
    """The same tables from all landed documents at once."""
    feed = spark.read.schema(schemas.FEED_DOCUMENTS).parquet(landing)
    names = ingest.ingest_drivers(feed).select("driver_id", F.concat_ws(" ", "forename", "surname").alias("driver"), "forename", "surname")
    return (championships.championship_table(ingest.ingest_results(feed)).join(names, "driver_id", "left")
            .select("feed_id", "season", "driver_id",
                    F.when(F.col("forename").isNotNull() & F.col("surname").isNotNull(), F.col("driver")).otherwise("Unknown Driver"),
                    "entries", "points", "wins", "rank"))


def test_tables_follow_late_documents(spark, tmp_path):
    """Made-up landings: a name after its results, an earlier season's document that takes a result back, a broken body."""
    landing, table, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")

    def run() -> dict:
        live.championship_stream(spark, str(landing), table, progress, files_per_batch=1).awaitTermination()
        got = live.current_championships(spark, table)
        assert rows_of(got) == rows_of(_batch(spark, str(landing)))
        return {(r.season, r.driver_id): (r.driver, r.points, r["rank"]) for r in got.collect()}

    def results(doc_id, season, *found, of=2020):
        return doc_id, "results", season, races_doc(of, [race(of, 1, results=list(found))])

    land(landing, "a", [(10, "drivers", 2020, drivers_doc(2020, [{"driverId": "bo", "givenName": "Bo"}]))])
    assert run() == {}
    land(landing, "b", [results(11, 2020, result(1, "ada", "red", 25), result(2, "bo", "red", 18)), (12, "results", 2020, "<html>")])
    assert run() == {(2020, "ada"): ("Unknown Driver", 25.0, 1), (2020, "bo"): ("Unknown Driver", 18.0, 2)}
    land(landing, "c", [(13, "drivers", 2021, drivers_doc(2021, [{"driverId": "ada", "givenName": "Ada", "familyName": "Alder"}]))])
    assert run()[2020, "ada"] == ("Ada Alder", 25.0, 1)
    # fetched for an earlier season, this document wins the first place: ada's result is taken back
    land(landing, "d", [results(14, 2019, result(1, "cy", "red", 25)), results(15, 2021, result(1, "ada", "red", 9), of=2021)])
    assert run() == {(2020, "cy"): ("Unknown Driver", 25.0, 1), (2020, "bo"): ("Unknown Driver", 18.0, 2),
                     (2021, "ada"): ("Ada Alder", 9.0, 1)}
    before = run()  # a restart with nothing new
    # an earlier fetch lands last and takes third place from dee
    land(landing, "e", [results(16, 2020, result(3, "dee", "red", 15))])
    land(landing, "f", [results(3, 2020, result(3, "bo", "red", 16))])
    assert run() == before | {(2020, "bo"): ("Unknown Driver", 34.0, 1), (2020, "cy"): ("Unknown Driver", 25.0, 2)}
