"""Incremental jobs: after every landing the table equals the batch job over what landed,
a restart resumes without loss or repeats, and late documents win when they should."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paddock.plans import ingest, marts
from paddock.sources.tables import RacingTables
from paddock.streaming import jobs as streams
from tests.conftest import rows_of
from tests.feed_docs import drivers_doc, race, races_doc, result
from tests.fixture_tables import fixture_tables

FEED_ARROW = pa.schema([("doc_id", pa.int64()), ("feed_id", pa.int64()), ("entity", pa.string()),
                        ("season", pa.int32()), ("page", pa.int32()), ("fetched_at", pa.timestamp("us")),
                        ("http_status", pa.int32()), ("body", pa.string())])


def land(folder, name: str, docs: list[tuple]) -> None:
    """Write one landed file of documents (doc_id, entity, season, body)."""
    rows = [{"doc_id": d, "feed_id": 1, "entity": e, "season": s, "page": 1,
             "fetched_at": datetime(s, 12, 1, 10, d % 60), "http_status": 200, "body": b} for d, e, s, b in docs]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=FEED_ARROW), str(folder / f"{name}.parquet"))


# made-up drivers
def _driver(number: str, name: str = "Ada") -> dict:
    return {"driverId": "ada", "permanentNumber": number, "givenName": name, "familyName": "Alder"}


def test_driver_upserts_follow_keep_first(spark, tmp_path):
    landing, table, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")
    feed = spark.read.schema(streams.schemas.FEED_DOCUMENTS)

    def run():
        streams.ingest_drivers_stream(spark, str(landing), table, progress, files_per_batch=1).awaitTermination()
        got = rows_of(streams.ingested_drivers(spark, table))
        expected = rows_of(ingest.ingest_drivers(feed.parquet(str(landing))))
        assert got == expected
        return {r[0]: r[1] for r in got}

    land(landing, "a", [(5, "drivers", 2020, drivers_doc(2020, [_driver("20")]))])
    assert run() == {"ada": 20}
    # a later document for a later season never replaces the row
    land(landing, "b", [(6, "drivers", 2021, drivers_doc(2021, [_driver("21"), {"driverId": "bo"}]))])
    assert run() == {"ada": 20, "bo": None}
    # a document landing late for an earlier season wins
    land(landing, "c", [(7, "drivers", 2019, drivers_doc(2019, [_driver("19")])),
                        (8, "drivers", 2019, "{}")])
    assert run() == {"ada": 19, "bo": None}
    # restarting with nothing new changes nothing
    assert run() == {"ada": 19, "bo": None}


def test_result_stream_equals_full_reload(spark, tmp_path):
    landing, table, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")
    land(landing, "a", [(1, "results", 2020, races_doc(2020, [race(2020, 1, results=[
        result(1, "ada", "red", 25), result(2, "bo", "red", 18)])]))])
    land(landing, "b", [(2, "results", 2020, races_doc(2020, [race(2020, 1, results=[
        result(1, "cy", "blue", 25)]), race(2020, 2, results=[result(1, "bo", "red", 25)])]))])
    land(landing, "c", [(3, "results", 2019, races_doc(2019, [race(2019, 5, results=[
        result(1, "ada", "red", 10)])]))])
    streams.ingest_results_stream(spark, str(landing), table, progress, files_per_batch=1).awaitTermination()
    got = rows_of(streams.ingested_results(spark, table))
    expected = rows_of(ingest.ingest_results(spark.read.schema(streams.schemas.FEED_DOCUMENTS).parquet(str(landing))))
    assert got == expected
    winners = {(r.result_id, r.driver_id) for r in streams.ingested_results(spark, table).collect()}
    assert ("2020_1_1", "ada") in winners and ("2020_1_1", "cy") not in winners


def test_standings_stream_after_each_batch(spark, tmp_path):
    t = fixture_tables(spark)
    landing, table, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")
    rows = t.results.orderBy("result_id").collect()
    schema_arrow = pa.schema([("result_id", pa.string()), ("race_id", pa.int64()), ("driver_id", pa.string()),
                              ("constructor_id", pa.string()), ("number", pa.int32()), ("grid", pa.int32()),
                              ("position", pa.int32()), ("position_text", pa.string()),
                              ("position_order", pa.int32()), ("points", pa.float64()), ("laps", pa.int32()),
                              ("status", pa.string())])
    landing.mkdir()
    seen = []
    for i, chunk in enumerate((rows[:4], rows[4:5], rows[5:] + rows[:2])):  # the last chunk repeats rows
        pq.write_table(pa.Table.from_pylist([r.asDict() for r in chunk], schema=schema_arrow),
                       str(landing / f"r{i}.parquet"))
        seen += chunk
        streams.driver_standings_stream(spark, str(landing), t.drivers, table, progress).awaitTermination()
        so_far = RacingTables(results=spark.createDataFrame(seen, t.results.schema), races=t.races,
                              drivers=t.drivers, teams=t.teams)
        assert rows_of(streams.driver_standings_table(spark, table)) == rows_of(marts.driver_standings(so_far))


def test_arrivals_count_late_documents(spark, tmp_path):
    landing, table, progress = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "progress")
    land(landing, "a", [(1, "drivers", 2020, drivers_doc(2020, [])), (2, "drivers", 2021, "<html>")])
    streams.feed_arrivals_stream(spark, str(landing), table, progress).awaitTermination()
    land(landing, "b", [(3, "drivers", 2020, drivers_doc(2020, []))])  # same fetch day as doc 1, lands late
    streams.feed_arrivals_stream(spark, str(landing), table, progress).awaitTermination()
    got = {(r.entity, str(r.fetch_date)): (r.documents, r.usable, r.seasons)
           for r in streams.feed_arrivals_table(spark, table).collect()}
    assert got[("drivers", "2020-12-01")] == (2, 2, 1)
    assert got[("drivers", "2021-12-01")] == (1, 0, 1)
    assert streams.feed_arrivals_table(spark, table).agg(F.sum("documents")).first()[0] == 3


def test_a_stopped_batch_loses_nothing(spark, tmp_path):
    """Batches never touch each other's files, and a replayed batch replaces only its own."""
    from paddock.streaming.upsert import compact, read_keyed, write_batch

    table = str(tmp_path / "table")
    rows = "k string, o int, v string"
    write_batch(spark.createDataFrame([("a", 2, "old"), ("b", 1, "kept")], rows), 0, table, ["k"], ["o"])
    first = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "table" / "epoch=0").iterdir()}
    batch = spark.createDataFrame([("a", 1, "first"), ("a", 3, "late"), ("b", 2, "late")], rows)
    # a batch that stopped halfway left part of its rows; then it is replayed
    write_batch(batch.where("k = 'b'"), 1, table, ["k"], ["o"])
    write_batch(batch, 1, table, ["k"], ["o"])
    expected = [("a", 1, "first"), ("b", 1, "kept")]
    assert sorted(map(tuple, read_keyed(spark, table, ["k"], ["o"]).collect())) == expected
    assert {f.name: f.stat().st_mtime_ns for f in (tmp_path / "table" / "epoch=0").iterdir()} == first
    compact(spark, table, str(tmp_path / "new"), ["k"], ["o"])
    assert sorted(map(tuple, read_keyed(spark, str(tmp_path / "new"), ["k"], ["o"]).collect())) == expected
    assert read_keyed(spark, str(tmp_path / "none"), ["k"]) is None
