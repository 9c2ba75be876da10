"""Upsert of a warehouse table and surrogate-id assignment.

``upsert`` returns the next state of a table: rows whose business key
matches the source take the source's update columns, unmatched source keys
become new rows with fresh surrogate ids, and nothing is deleted.  Spark
Parquet tables have no MERGE, so the result is written as a new version.

Scale notes.  The source is collapsed to one row per key first (a
map-side partial aggregate).  The target is combined with it through a
left join, which adaptive execution turns into a broadcast of the source
when the source's measured size is small, so the target is not shuffled;
new keys are found by probing the batch keys with the target's key
columns (a semi join, broadcast the same way) and removing those present.
Target rows with a null key part can never match and bypass both joins,
so a mass of null keys cannot pile up in one task.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import all_present, any_null, differs
from starmart.schemas import TableSpec
from starmart.sources.store import staged

FEW_ROWS = 100_000  # so many rows are numbered by one task, without the jobs that dealing them by range takes
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def collapse(source: DataFrame, key: list[str], update: list[str]) -> DataFrame:
    """One row per key: the row with the greatest update columns, compared in order.

    Nulls rank below any value and text compares by code point.
    """
    return source.groupBy(*key).agg(F.max(F.struct(*update)).alias("_best")).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in update]
    )


def conflicting_keys(source: DataFrame, key: list[str], update: list[str]) -> int:
    """Number of non-null keys to which ``source`` gives more than one version."""
    versions = source.where(all_present(key)).groupBy(*key).agg(
        F.count_distinct(F.struct(*update)).alias("_versions"))
    return versions.where(F.col("_versions") > 1).count()


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df`` (0 when empty); one aggregated row reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids_counted(rows: DataFrame, id_col: str, start: int, order_by: list[str]) -> tuple[DataFrame, int]:
    """``assign_ids``, also returning the last id handed out (``start`` when there are no rows)."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    rows = staged(rows, "unnumbered")  # the range sampling and the numbering read the rows once, from here
    count = rows.count()
    if not count:
        return rows.withColumn(id_col, F.lit(start).cast("bigint")), start
    if count <= FEW_ROWS:
        following = F.lit(start + 1).cast("bigint") + F.monotonically_increasing_id()
        return staged(rows.coalesce(1).sortWithinPartitions(*order).withColumn(id_col, following), "numbered"), start + count
    numbered = staged(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("_rid", _PARTITION_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    counts = sorted(numbered.groupBy(part.alias("_part")).count().collect())  # one row per partition
    ends = list(accumulate(count for _, count in counts))
    offsets = rows.sparkSession.createDataFrame(
        [(p, end - count) for (p, count), end in zip(counts, ends, strict=True)], "_part bigint, _offset bigint")
    out = (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + local + F.lit(1))
        .drop("_rid", "_part", "_offset")
    )
    return out, start + ends[-1]


def assign_ids(rows: DataFrame, id_col: str, start: int, order_by: list[str]) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in ``order_by`` order (nulls first).

    The numbering is the rows' rank in that order, so it does not depend on
    how the data is partitioned, yet no task ever holds more than one range
    partition: rows are range-partitioned and sorted, numbered within their
    partition, and shifted by the row counts of the partitions before them
    (a table with one row per partition, the only thing broadcast).  The
    numbered rows are written to the shared folder first, so a lost
    executor cannot renumber them on recomputation.
    """
    return assign_ids_counted(rows, id_col, start, order_by)[0]


def upsert_counted(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    run_ts: dt.datetime,
    touch: str = "always",
    on_duplicate: str = "pick",
    last_id: int | None = None,
) -> tuple[DataFrame, int]:
    """Next state of ``target`` after merging ``source`` on ``spec.key``, and its last id.

    ``last_id`` is the largest id the table ever handed out, when the caller
    keeps it; otherwise the target's ids are scanned for it.

    * Source rows sharing a key collapse to the greatest update columns
      (``on_duplicate="pick"``); with ``"error"`` a key given several
      versions raises ``ValueError`` instead.
    * Every target row whose key equals a source key (plain equality, so a
      null part never matches) takes the source's update columns, nulls
      included, and ``load_dttm = run_ts``; with ``touch="changed"`` the
      load time moves only when an update column changes (null-safe).
    * Each unmatched source key adds one row; each source row with a null
      key part is inserted as it is.  New rows get ids above the largest
      existing id, in business-key order, and ``load_dttm = run_ts``.
    * Nothing is deleted.
    """
    if touch not in ("always", "changed"):
        raise ValueError("touch must be 'always' or 'changed'")
    if on_duplicate not in ("pick", "error"):
        raise ValueError("on_duplicate must be 'pick' or 'error'")
    key, update, id_col = list(spec.key), list(spec.update), spec.id
    if on_duplicate == "error":
        conflicts = conflicting_keys(source, key, update)
        if conflicts:
            raise ValueError(f"{spec.name}: {conflicts} keys are given more than one version")
    columns = spec.schema.fieldNames()
    ts = F.lit(run_ts).cast("timestamp")

    # The collapsed batch is read by the update join, the key probe and the
    # insert; storing it keeps the batch from being re-aggregated.
    candidates = staged(collapse(source.where(all_present(key)), key, update), "candidates")
    keyless = source.where(any_null(key)).select(*key, *update)

    matchable = target.where(all_present(key))
    unmatchable = target.where(any_null(key))
    incoming = candidates.select(
        *key, *[F.col(c).alias(f"_new_{c}") for c in update], F.lit(True).alias("_hit")
    )
    joined = matchable.join(incoming, key, "left")
    hit = F.col("_hit").isNotNull()
    if touch == "always":
        stamp = F.when(hit, ts).otherwise(F.col("load_dttm"))
    else:
        changed = F.lit(False)
        for c in update:
            changed = changed | differs(c, f"_new_{c}")
        stamp = F.when(hit & changed, ts).otherwise(F.col("load_dttm"))
    updated = joined.select(
        *[
            F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in update
            else stamp.alias(c) if c == "load_dttm"
            else F.col(c)
            for c in columns
        ]
    )

    # Keys already in the target, found by probing the (small) batch keys
    # with the target's key columns, so the target itself is not shuffled.
    present = matchable.select(*key).join(candidates.select(*key), key, "left_semi").distinct()
    new_keys = candidates.join(present, key, "left_anti")
    inserts = new_keys.unionByName(keyless)
    attributes = [c for c in columns if c not in (id_col, "load_dttm")]
    start = max_id(target, id_col) if last_id is None else last_id
    numbered, last = assign_ids_counted(inserts.select(*attributes), id_col, start, attributes)
    inserted = numbered.withColumn("load_dttm", ts)
    result = updated.unionByName(unmatchable.select(*columns)).unionByName(inserted.select(*columns))
    return result, last


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec, run_ts: dt.datetime, touch: str = "always",
           on_duplicate: str = "pick", last_id: int | None = None) -> DataFrame:
    """Next state of ``target`` after merging ``source``; see ``upsert_counted``."""
    return upsert_counted(target, source, spec, run_ts, touch, on_duplicate, last_id)[0]
