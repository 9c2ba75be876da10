"""Customers that the warehouse holds several times because a name or e-mail was spelled differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.store import staged

PERSON = ["person_name", "person_email"]


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def normal_form(text: str) -> Column:
    """Text without differences in case, in composed or separate accents, and in the amount of white space."""
    return F.btrim(F.regexp_replace(_composed(F.lower(text)), "[ \\t\\r\\n]+", " "))


def identify(customers: DataFrame) -> DataFrame:
    """Each customer row with the person it belongs to.

    Rows are one person if the normal forms of name and e-mail agree; a row without either is
    a person of its own.  A person is known by its smallest customer_id.  Adds person_id,
    person_name, person_email and merged_ids, the number of the person's rows.
    """
    normal = {"person_name": normal_form("customer_name"), "person_email": normal_form("customer_email")}
    named = staged(customers.withColumns(normal), "persons")
    people = named.dropna(subset=PERSON).groupBy(*PERSON).agg(F.min("customer_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    return named.join(people, PERSON, "left").select(
        *customers.columns, F.coalesce("_first", "customer_id").alias("person_id"), *PERSON, F.coalesce("_rows", F.lit(1)).cast("long").alias("merged_ids"))


def move_facts(facts: DataFrame, identities: DataFrame) -> DataFrame:
    """The facts under their persons' ids; only ids that change are joined, and no fact is lost or merged."""
    moved = identities.where("customer_id != person_id").select("customer_id", "person_id")
    return facts.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*facts.columns)
