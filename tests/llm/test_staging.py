"""Staged writes, on texts made up for the test."""

import pyarrow as pa
from pyspark.sql import functions as F

from playmetrics.llm.common import STAGING, staged


def test_staged_writes_hand_long_texts_over_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    before = {key: spark.conf.get(key) for key in STAGING}
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text"))
    found = staged(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(r.rows for r in found) == 40 and max(r.bytes for r in found) < 12 << 20
    assert {key: spark.conf.get(key) for key in STAGING} == before
