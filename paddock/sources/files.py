"""Header CSV and Parquet datasets: writing, reading back, counting rows written.

CSV follows the common dialect: a field holding a comma, quote or line
break is quoted with inner quotes doubled, NULL is an empty unquoted field,
an empty string is ``""``, and blanks at the edges of a field are kept.  The
text 'NA' stays text.  Reading declares the schema, so no pass is spent on
type inference and every reader gets the same types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quoted empty fields are read as this marker and turned back into '' after
# parsing; unquoted empty fields are NULL.
_EMPTY_MARK = "\u0001\u0002"

CSV_READ = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True,
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read header CSV under a declared schema.

    A malformed number or date reads as NULL; ``strict=True`` fails instead.
    """
    df = spark.read.schema(schema).options(**CSV_READ, mode="FAILFAST" if strict else "PERMISSIVE").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def _csv_field(value: Column) -> Column:
    """A field as CSV text: quoted when empty, edged by blanks, or holding a comma, quote or line break."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(r'^$|^\s|\s$|[,"\r\n]'), quoted).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV, replacing what was there.

    Spark's own CSV writer leaves blanks at the edges of a field unquoted, so each
    line is built from its columns; every file begins with the header.
    """
    if df.isEmpty():
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        return
    header = F.lit(",".join(df.columns))
    rows = df.select(F.concat_ws(",", *[_csv_field(F.col(f"`{c}`")) for c in df.columns]).alias("line"),
                     F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row"))
    lines = rows.select(F.when(F.col("row") == 0, F.concat_ws("\n", header, "line")).otherwise(F.col("line")).alias("line"))
    lines.write.mode("overwrite").text(path)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  gather: bool = True) -> int:
    """Write ``df`` to ``path``, replacing what was there, and return the rows written.

    Rows of one folder are gathered first, for few files in each, at the cost of a shuffle;
    ``gather=False`` writes them from where they are.

    Parquet answers from its file footers.  Rows written as CSV are counted in
    ``df``, which costs less than parsing the text again: pass a stored table.
    """
    spark = df.sparkSession
    if partition_by and gather:
        # Cluster rows by the partition columns, letting adaptive execution split
        # a hot value over several tasks and merge small ones: few files per folder.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path).count()
    if fmt == "csv":
        write_csv(df, path)
        return df.count()
    raise ValueError(f"unknown format {fmt!r}")


def write_many(items: list[tuple[str, DataFrame, str, str, list[str] | None]],
               parallel: int = 4) -> list[tuple[str, int]]:
    """Write several independent datasets at once: (name, df, path, fmt, partition_by) each.

    Spark runs jobs submitted from different threads side by side, so small
    datasets no longer wait for each other to fill the cluster.  Returns
    (name, rows written) in the order given; any failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(name, pool.submit(write_counted, df, path, fmt, part)) for name, df, path, fmt, part in items]
        return [(name, fut.result()) for name, fut in futures]


def check_separate(out: str, inputs: list[str]) -> None:
    """Refuse to write where the same run reads."""
    norm = out.rstrip("/") + "/"
    for src in inputs:
        s = src.rstrip("/") + "/"
        if norm.startswith(s) or s.startswith(norm):
            raise ValueError(f"output {out} overlaps input {src}")
