"""Upsert and surrogate-id semantics on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import upsert as upsert_module
from starmart.operators.upsert import assign_ids, upsert
from tests.builders import T0, UTC, d

RUN = dt.datetime(2025, 1, 2, 2, 0, tzinfo=UTC)
SPEC = schemas.CUSTOMER_DIM


def _dim(spark, rows):
    return spark.createDataFrame(rows, schemas.D_CUSTOMER)


def _source(spark, rows):
    return spark.createDataFrame(rows, "customer_name string, customer_address string, "
                                       "customer_birthday date, customer_email string")


def _rows(df):
    return sorted(df.collect(), key=lambda r: r.customer_id)


def test_matched_rows_take_new_values_and_new_keys_get_ids_above_max(spark):
    target = _dim(spark, [(5, "Ann", "Old St", d(1, 1, 1990), "ann@x.test", T0),
                          (9, "Bob", "B St", d(2, 2, 1991), "bob@x.test", T0)])
    source = _source(spark, [("Ann", "New St", d(1, 1, 1990), "ann@x.test"),
                             ("Cid", "C St", None, "cid@x.test")])
    out = _rows(upsert(target, source, SPEC, RUN))
    assert [(r.customer_id, r.customer_address) for r in out] == [(5, "New St"), (9, "B St"), (10, "C St")]
    assert out[0].load_dttm == RUN.replace(tzinfo=None)
    assert out[1].load_dttm == T0.replace(tzinfo=None)
    assert out[2].load_dttm == RUN.replace(tzinfo=None)


def test_source_null_overwrites_target(spark):
    target = _dim(spark, [(1, "Ann", "Old St", d(1, 1, 1990), "ann@x.test", T0)])
    out = _rows(upsert(target, _source(spark, [("Ann", None, None, "ann@x.test")]), SPEC, RUN))
    assert (out[0].customer_address, out[0].customer_birthday) == (None, None)


def test_conflicting_versions_collapse_to_the_greatest(spark):
    target = _dim(spark, [(1, "Ann", "A", d(1, 1, 1990), "ann@x.test", T0)])
    source = _source(spark, [("Ann", "B", d(1, 1, 1990), "ann@x.test"),
                             ("Ann", "C", None, "ann@x.test"),
                             ("Ann", None, d(5, 5, 1999), "ann@x.test")])
    out = _rows(upsert(target, source, SPEC, RUN))
    assert len(out) == 1 and out[0].customer_address == "C"


def test_null_key_never_matches_and_is_inserted_again(spark):
    target = _dim(spark, [(1, "Ann", "A", None, None, T0)])
    source = _source(spark, [("Ann", "A", None, None)])
    out = _rows(upsert(target, source, SPEC, RUN))
    assert [r.customer_id for r in out] == [1, 2]
    again = _rows(upsert(spark.createDataFrame(out, schemas.D_CUSTOMER), source, SPEC, RUN))
    assert [r.customer_id for r in again] == [1, 2, 3]


def test_every_old_row_sharing_a_key_is_updated(spark):
    target = _dim(spark, [(1, "Ann", "A", None, "ann@x.test", T0), (2, "Ann", "B", None, "ann@x.test", T0)])
    out = _rows(upsert(target, _source(spark, [("Ann", "Z", None, "ann@x.test")]), SPEC, RUN))
    assert [r.customer_address for r in out] == ["Z", "Z"]


def test_touch_changed_keeps_load_time_of_unchanged_rows(spark):
    target = _dim(spark, [(1, "Ann", "A", None, "ann@x.test", T0), (2, "Bob", "B", None, "bob@x.test", T0)])
    source = _source(spark, [("Ann", "A", None, "ann@x.test"), ("Bob", "B2", None, "bob@x.test")])
    out = _rows(upsert(target, source, SPEC, RUN, touch="changed"))
    assert out[0].load_dttm == T0.replace(tzinfo=None)
    assert out[1].load_dttm == RUN.replace(tzinfo=None)


def test_text_keys_compare_exactly(spark):
    # Made-up names: a composed and a decomposed accent, and a case variant of the e-mail.
    target = _dim(spark, [(1, "José", "A", None, "jose@x.test", T0)])
    source = _source(spark, [("José", "A", None, "jose@x.test"), ("José", "A", None, "JOSE@x.test")])
    out = _rows(upsert(target, source, SPEC, RUN))
    assert len(out) == 3 and out[0].load_dttm == T0.replace(tzinfo=None)


def test_empty_target_and_empty_source(spark):
    empty_target = _dim(spark, [])
    out = _rows(upsert(empty_target, _source(spark, [("Ann", "A", None, "a@x.test")]), SPEC, RUN))
    assert [r.customer_id for r in out] == [1]
    assert upsert(empty_target, _source(spark, []), SPEC, RUN).count() == 0


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    one = {r.k: r.id for r in assign_ids(rows.repartition(1), "id", 100, ["k"]).collect()}
    many = {r.k: r.id for r in assign_ids(rows.repartition(13), "id", 100, ["k"]).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 5101))
    assert one["k00000"] == 101 and one["k04999"] == 5100


def test_few_rows_are_numbered_as_many_are(spark, monkeypatch):
    names = spark.createDataFrame([(n,) for n in ["b", None, "a", "d", "c"]], "name string")
    context = spark.sparkContext
    found, jobs = [], []
    for few in (upsert_module.FEW_ROWS, 0):
        monkeypatch.setattr(upsert_module, "FEW_ROWS", few)
        context.setJobGroup(f"numbering-{few}", "numbering")
        numbered, last = upsert_module.assign_ids_counted(names, "id", 7, ["name"])
        found.append((sorted((r.id, r.name) for r in numbered.collect()), last))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"numbering-{few}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found[0] == found[1] == ([(8, None), (9, "a"), (10, "b"), (11, "c"), (12, "d")], 12)
    assert jobs[0] < jobs[1]
