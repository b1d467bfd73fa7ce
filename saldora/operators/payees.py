"""Spellings of one payee, brought together under the most used one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.session import work_path
from saldora.sources.sinks import write_snapshot


def clean_name(name: str) -> Column:
    """Lower case in composed form, white space only within and as single blanks."""
    @F.pandas_udf("string")
    def clean(names: pd.Series) -> pd.Series:
        return names.map(lambda one: " ".join(unicodedata.normalize("NFC", one.lower()).split()))

    return clean(name)


def near_names(names: DataFrame, least: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``name`` values of at least ``least`` characters that differ by one character, or by further words.

    No names are compared in pairs. Names that differ in one character are equal without it, so those
    with an equal rest at one place are linked to the first of them. A name with one more character, or with more
    words, holds the shorter name whole, which is looked up.
    """
    names = names.where(F.length("name") >= least)
    places = F.sequence(F.lit(1), F.length("name"))
    rests = names.select("name", F.posexplode(F.transform(places, lambda k: F.concat(F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.length("name"))))).alias("k", "rest"))
    first = rests.groupBy("k", "rest").agg(F.min("name").alias("b"), F.count("*").alias("n")).where("n > 1")
    replaced = rests.join(first, ["k", "rest"]).select(F.col("name").alias("a"), "b")
    starts = F.transform(F.filter(places, lambda k: F.substring("name", k, F.lit(1)) == " "), lambda k: F.substring("name", F.lit(1), k - 1))
    shorter = rests.select("name", "rest").unionByName(names.select("name", F.explode(starts).alias("rest")))
    longer = shorter.join(names.select(F.col("name").alias("b")), F.col("rest") == F.col("b")).select(F.col("name").alias("a"), "b")
    return replaced.unionByName(longer).where("a != b").distinct()


def first_reached(links: DataFrame, folder: str) -> DataFrame:
    """For each name in ``links`` the first one that links lead to, as ``name`` and ``first``.

    Every turn takes the first of what all neighbours reach and of what that one reaches itself, so
    long chains need few turns. Each turn is written below ``folder``.
    """
    links = write_snapshot(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), f"{folder}/links")
    reached, turn = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("name"), F.least("a", "b").alias("first")), 0
    while True:
        reached = write_snapshot(reached, f"{folder}/turn-{turn}")
        steps = links.unionByName(reached.select(F.col("name").alias("a"), F.col("first").alias("b")))
        further = steps.join(reached.select(F.col("name").alias("b"), "first"), "b").groupBy(F.col("a").alias("name")).agg(F.min("first").alias("next"))
        moved = reached.join(further, "name").where("next < first")
        if moved.isEmpty():
            return reached
        reached, turn = reached.join(further, "name").select("name", F.least("first", "next").alias("first")), turn + 1


def unify_payees(rows: DataFrame, least: int = 8) -> DataFrame:
    """Every stored ``applicant`` with its ``payee`` and its ``bookings``.

    Names count in lower case, composed form and with single blanks. Two of at least ``least`` characters belong together if they differ
    by one inserted, deleted or replaced character or if one goes on after the other and a blank,
    directly or through other names. The payee is the one with most bookings, ties to the first.
    """
    folder = work_path(rows.sparkSession, "payees")
    stored = rows.where("applicant IS NOT NULL").groupBy("applicant").agg(F.count("*").alias("bookings"))
    stored = write_snapshot(stored.withColumn("name", clean_name("applicant")), f"{folder}/stored")
    names = write_snapshot(stored.groupBy("name").agg(F.sum("bookings").alias("n")), f"{folder}/names")
    groups = names.join(first_reached(near_names(names, least), folder), "name", "left").select("name", "n", F.coalesce("first", "name").alias("first"))
    best = groups.groupBy("first").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("payee"))
    return stored.join(groups.join(best, "first").select("name", "payee"), "name").select("applicant", "payee", "bookings")
