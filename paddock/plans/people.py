"""People who sit in the driver roster under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.operators.groups import connected_groups


@F.pandas_udf(StringType())
def plain_letters(texts: pd.Series) -> pd.Series:
    """Texts in lower case, without accents and white space."""
    def plain(text: str) -> str:
        parts = unicodedata.normalize("NFD", "".join(text.lower().split()))
        return "".join(c for c in parts if unicodedata.category(c) != "Mn")

    return texts.map(plain)


def alike_texts(people: DataFrame) -> DataFrame:
    """Pairs ``text`` < ``other`` that differ by at most one inserted, removed or replaced character.

    Texts one slip apart become equal when the right character is left out of one or
    both.  So they meet by what remains of them, and no others are compared.  A text
    leaves as many rows as it has characters, which Spark does not foresee: the merge
    hint keeps it from sending them all to every executor.
    """
    text = F.col("text")
    without_one = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    left = people.select("text", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), without_one))).alias("left"))
    return (left.join(left.select(F.col("text").alias("other"), "left").hint("merge"), "left").where("text < other")
            .where(F.levenshtein("text", "other") <= 1).select("text", "other").distinct())


def same_person_drivers(drivers: DataFrame) -> DataFrame:
    """Driver ids that name and birth date give away as one person, despite one slip.

    Two drivers are alike when their texts (plain name, then birth date) differ by at most
    one inserted, removed or replaced character, and a person is all that are linked by
    being alike.  Returns driver_id, ``person_id`` (the lowest id of the group) and
    ``ids``, how many it has; drivers without name or date, or alone, are left out.
    """
    named = drivers.dropna(subset=["driver_id", "forename", "surname", "dateOfBirth"]).select(
        "driver_id", F.concat(plain_letters(F.concat("forename", "surname")), F.date_format("dateOfBirth", "yyyy-MM-dd")).alias("text"))
    groups = connected_groups(alike_texts(named.select("text").distinct()), "text", "other").withColumnRenamed("member", "text")
    rows = named.join(groups, "text", "left").select("driver_id", F.coalesce("group", "text").alias("group"))
    persons = rows.groupBy("group").agg(F.min("driver_id").alias("person_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return rows.join(persons, "group").select("driver_id", "person_id", "ids")
