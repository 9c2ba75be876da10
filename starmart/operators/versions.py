"""Every version of a dimension row's attributes, with the time from which and to which it held.

The dimension load overwrites attributes in place; this keeps what it overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import all_present
from starmart.operators.upsert import assign_ids, max_id
from starmart.schemas import TableSpec


def first_versions(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    """Start the history: each row holds since its load time."""
    return dimension.select(spec.id, *spec.attributes, F.col("load_dttm").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))


def advance_versions(history: DataFrame, batches: DataFrame, spec: TableSpec) -> DataFrame:
    """The history after one or more batches, whose rows carry their run time in ``valid_from``.

    A batch gives each key the version that the dimension load would pick.  Where its
    attributes differ from the current ones (null equals null), the current version ends at
    the run time and a new one starts; a return to earlier values is a new version.  Rows
    that share a key each get it.  An unknown key starts with a new id.  Rows with a null in
    the key are skipped, and so is a batch that isn't later than a current version, so that a
    batch given again changes nothing.
    """
    key, update = list(spec.key), list(spec.update)
    picked = (batches.where(all_present(key)).groupBy(*key, "valid_from").agg(F.max(F.struct(*update)).alias("_best"))
              .select(*key, "valid_from", "_best.*").checkpoint())
    current = history.where("valid_to is null")
    holders = current.where(all_present(key)).select(spec.id, *key, F.col("valid_from").alias("_since"))
    known = picked.join(holders, key).where(F.col("valid_from") > F.col("_since")).drop("_since")
    unknown = picked.join(holders, key, "left_anti")
    ids = assign_ids(unknown.select(*key).distinct(), spec.id, max_id(history, spec.id), key)
    states = current.drop("valid_to").unionByName(known).unionByName(unknown.join(ids, key))

    in_time = Window.partitionBy(spec.id).orderBy("valid_from")
    attributes = F.struct(*update)
    changes = states.withColumn("_before", F.lag(attributes).over(in_time)).withColumn("_nth", F.row_number().over(in_time)).where(
        (F.col("_nth") == 1) | ~attributes.eqNullSafe(F.col("_before")))
    renewed = changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(*history.columns)
    return history.where("valid_to is not null").unionByName(renewed)
