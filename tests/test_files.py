"""Files as written: which fields are quoted, and where jobs put them."""

from __future__ import annotations

from paddock.session import OUTPUT_CONF, output_dir
from paddock.sources.feed import entity_array
from paddock.sources.files import read_csv, write_csv


def test_csv_quotes_what_needs_it(spark, tmp_path):
    # made-up fields with every kind of trouble
    rows = [(" lead", 1, None), ("trail ", 2, ""), ('a "b", c', None, "two\nlines"), ("NA", 4, "plain")]
    df = spark.createDataFrame(rows, "name string, n int, note string").coalesce(1)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    text = "".join(f.read_text() for f in (tmp_path / "csv").glob("part-*"))
    assert text == 'name,n,note\n" lead",1,\n"trail ",2,""\n"a ""b"", c",,"two\nlines"\nNA,4,plain\n'
    assert sorted(map(str, read_csv(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))
    write_csv(df.where("n > 9"), path)
    assert "".join(f.read_text() for f in (tmp_path / "csv").glob("part-*")) == "name,n,note\n"


def test_text_after_the_object_makes_a_document_unusable(spark):
    body = '{"MRData": {"DriverTable": {"Drivers": [{"driverId": "ada"}]}}}'
    df = spark.createDataFrame([(body,), (body + " trailing <html>",), (body + "," + body,), ("",), (None,)], "body string")
    assert [r[0] is not None for r in df.select(entity_array("drivers")).collect()] == [True, False, False, False, False]


def test_named_output_folder_stays_the_same(spark):
    assert output_dir(spark, "marts", "/in") != output_dir(spark, "marts", "/in")
    spark.conf.set(OUTPUT_CONF, "/out/")
    try:
        assert output_dir(spark, "marts", "/in") == output_dir(spark, "marts", "/in/")
        assert output_dir(spark, "marts", "/in") != output_dir(spark, "marts", "/other")
        assert output_dir(spark, "marts", "/in").startswith("/out/marts-")
    finally:
        spark.conf.unset(OUTPUT_CONF)
