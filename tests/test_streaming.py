"""Tables kept current from a stream equal those computed from the whole log."""

import os
from collections import Counter

from playmetrics.plans.warehouse import Warehouse
from playmetrics.operators import retention
from playmetrics.sources.workspace import job_folder
from playmetrics.streaming.incremental import IncrementalStores, run_incremental


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_several_files_in_any_order_give_the_batch_tables(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    folder = job_folder(spark, "t-stream")
    # Days are spread over all files, so that later batches change days that earlier ones wrote.
    march = wh.raw.where("month = 3 AND day <= 9")
    march.repartition(3, "timestamp").write.parquet(f"{folder}/events")
    assert len(spark.read.parquet(f"{folder}/events").inputFiles()) == 3
    wh.raw = march
    stores = IncrementalStores(spark, f"{folder}/tables", compact_at=3)
    for _ in range(2):  # the second start finds nothing new
        query = run_incremental(spark, f"{folder}/events", stores, f"{folder}/checkpoint", files_per_trigger=1)
        query.awaitTermination()
    assert _rows(stores.install_detail()) == _rows(wh.install_detail)
    assert _rows(stores.active_detail()) == _rows(wh.active_detail)
    assert not stores.active.days(min_parts=3)  # rewritten as one part
    assert _rows(stores.dnu.read()) == _rows(wh.dnu.select(stores.dnu.read().columns))
    assert _rows(stores.dau.read()) == _rows(wh.active_users("day").select(stores.dau.read().columns))
    wide = retention.retention_wide(wh.install_detail, wh.active_keys)
    assert _rows(stores.retention.read()) == _rows(wide.select(stores.retention.read().columns))
