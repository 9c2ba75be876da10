"""Streaming jobs: any micro-batch split, and a stop and resume, give the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.report import customer_report, status_counts
from starmart.operators.star import collapse_staged, load_dimension, order_lines, resolve_keys
from starmart.operators.upsert import upsert
from starmart.queries import common
from starmart.sources.store import Warehouse, new_run_folder
from starmart.sources.systems import consolidate_sources
from starmart.sources.tables import read_sources, table_path
from starmart.streaming import jobs
from starmart.streaming.consolidate import run_consolidation
from tests.oracle import rows


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in ``parts`` successive folders (arrival order)."""
    pieces = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/arrival-{i}"
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths, landing):
    """Move arrival folders' rows into the landing folder, one file each."""
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(landing)


def _same(a, b):
    assert rows(a.collect()) == rows(b.collect())


def test_status_counts_stream_resumes(spark, odd):
    root = new_run_folder(spark, "test-stream-status")
    star = common.star(spark, odd)
    arrivals = _split(star["f_order"], f"{root}/arrivals", 4)
    landing = f"{root}/landing"
    wh = Warehouse(spark, f"{root}/wh")
    _land(spark, arrivals[:2], landing)
    jobs.status_counts_stream(spark, wh, landing, star, f"{root}/ckpt", files_per_batch=1)
    _land(spark, arrivals[2:], landing)
    result = jobs.status_counts_stream(spark, wh, landing, star, f"{root}/ckpt", files_per_batch=1)
    lines = order_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"],
                        customer_attributes=False, load_times=False)
    _same(result, status_counts(lines))


def test_status_counts_stream_keeps_no_state_in_executors(spark, odd):
    root = new_run_folder(spark, "test-stream-stateless")
    star = common.star(spark, odd)
    jobs.status_counts_stream(spark, Warehouse(spark, f"{root}/wh"), table_path(odd, "f_order"), star, f"{root}/ckpt")
    checkpoint = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/ckpt")
    files = checkpoint.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert "state" not in {status.getPath().getName() for status in files.listStatus(checkpoint)}


def test_report_stream_matches_batch_report(spark, small):
    root = new_run_folder(spark, "test-stream-report")
    star = common.star(spark, small)
    arrivals = _split(star["f_order"], f"{root}/arrivals", 3)
    landing = f"{root}/landing"
    wh = Warehouse(spark, f"{root}/wh")
    _land(spark, arrivals[:1], landing)
    jobs.report_stream(spark, wh, landing, star, f"{root}/ckpt", files_per_batch=1)
    _land(spark, arrivals[1:], landing)
    result = jobs.report_stream(spark, wh, landing, star, f"{root}/ckpt", files_per_batch=1)
    lines = order_lines(star["f_order"], star["d_craftsman"], star["d_customer"], star["d_product"],
                        customer_attributes=False, load_times=False)
    fixed = [c for c in schemas.REPORT_COLUMNS if c not in ("top_product_category", "top_craftsman_id")]
    _same(result.select(*fixed), customer_report(lines, star["d_customer"]).select(*fixed))


def test_consolidation_stream_emits_each_row_once(spark, odd):
    root = new_run_folder(spark, "test-stream-consolidate")
    srcs = read_sources(spark, odd)
    paths = {}
    for name in schemas.ORDER_TABLES:
        paths[name] = f"{root}/in/{name}"
        _land(spark, _split(srcs[name], f"{root}/arrivals/{name}", 3), paths[name])
    lookups = {n: srcs[n] for n in schemas.SOURCES if n not in schemas.ORDER_TABLES}
    out = run_consolidation(spark, paths, lookups, f"{root}/out", f"{root}/ckpt", files_per_batch=1)
    _same(out, consolidate_sources(srcs))
    again = run_consolidation(spark, paths, lookups, f"{root}/out", f"{root}/ckpt", files_per_batch=1)
    assert again.count() == out.count()
    anew = run_consolidation(spark, paths, lookups, f"{root}/out", f"{root}/ckpt-2", files_per_batch=2)
    assert anew.count() == out.count(), "rows already written are emitted again by a stream that starts anew"


def test_fact_merge_stream_matches_one_shot_load(spark, odd):
    root = new_run_folder(spark, "test-stream-facts")
    star = common.star(spark, odd)
    feed = consolidate_sources(read_sources(spark, odd))
    dims = {spec.name: load_dimension(star[spec.name], feed, spec, common.RUN_TS).checkpoint()
            for spec in schemas.DIMENSIONS}
    staged = resolve_keys(feed, dims["d_craftsman"], dims["d_customer"], dims["d_product"])
    wh = Warehouse(spark, f"{root}/wh")
    wh.attach({"f_order": table_path(odd, "f_order")})
    landing = f"{root}/landing"
    _land(spark, _split(staged, f"{root}/arrivals", 4), landing)
    streamed = jobs.fact_merge_stream(spark, wh, landing, common.RUN_TS, f"{root}/ckpt", files_per_batch=1)
    once = upsert(star["f_order"], staged, schemas.ORDER_FACT, common.RUN_TS)
    assert streamed.count() == once.count()
    old_ids = star["f_order"].select("order_id")
    keep = ["order_id", *schemas.ORDER_FACT.key, *schemas.ORDER_FACT.update]
    _same(streamed.join(old_ids, "order_id", "left_semi").select(*keep),
          once.join(old_ids, "order_id", "left_semi").select(*keep))
    new_cols = [*schemas.ORDER_FACT.key, *schemas.ORDER_FACT.update]
    _same(streamed.join(old_ids, "order_id", "left_anti").select(*new_cols),
          once.join(old_ids, "order_id", "left_anti").select(*new_cols))
    assert streamed.select("order_id").distinct().count() == streamed.count()
    assert collapse_staged(staged).count() > 0


def test_replayed_micro_batch_is_skipped(spark):
    from starmart.streaming import merge

    root = new_run_folder(spark, "test-replayed-batch")
    wh = Warehouse(spark, root)
    wh.write("counts", spark.createDataFrame([(1, "a", 1)], "k bigint, p string, n bigint"))
    merge.replace_rows(wh, "counts", spark.createDataFrame([(1, "a", 5)], "k bigint, p string, n bigint"),
                       ["k", "p"], merge.batch_tag("counts", 0))
    merge.replace_rows(wh, "counts", spark.createDataFrame([(1, "a", 9)], "k bigint, p string, n bigint"),
                       ["k", "p"], merge.batch_tag("counts", 0))
    assert [tuple(r) for r in wh.read("counts").collect()] == [(1, "a", 5)]
    restarted = Warehouse(spark, root)
    assert restarted.has_batch("counts", 0) and not restarted.has_batch("counts", 1)


def test_second_stream_into_a_warehouse_is_not_a_replay(spark, odd):
    root = new_run_folder(spark, "test-stream-two")
    facts = common.star(spark, odd)["f_order"].select(*schemas.STAGED_FACT_COLUMNS)
    wh = Warehouse(spark, f"{root}/wh")
    wh.create("f_order", schemas.F_ORDER)
    complete = facts.dropna().dropDuplicates(list(schemas.ORDER_FACT.key))
    for i, path in enumerate(_split(complete, f"{root}/arrivals", 2)):
        jobs.fact_merge_stream(spark, wh, path, common.RUN_TS, f"{root}/ckpt-{i}")
    assert wh.read("f_order").count() == complete.count()
