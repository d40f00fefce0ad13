"""The stages from documents to tokens, on documents made up for the test."""

import os

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_keep_clean_documents_whatever_their_ids(spark, tmp_path):
    good = [" ".join(f"w{(i * 7 + k * k) % 97}x{i}" for k in range(40)) for i in range(60)]
    bad = [" | ".join(["buy", "now"] * 20) + f" {i}" for i in range(60)]
    item = " ".join(f"question{k}" for k in range(12))
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(
        os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(
        os.path.join(tmp_path, "benchmark.parquet"))
    rows = [(i, t, "en") for i, t in enumerate(good + bad)]
    rows += [(None, good[0] + " without id", None), (None, good[1] + " no id either", "en"),
             (3, good[2] + " with the id of another", "en"), (200, f"{good[4]} {item}", "en"), (201, good[5], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    kept = STAGES["quality"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, _ in rows if not t.startswith("buy"))

    docs = docs.filter("text NOT LIKE 'buy%'")
    kept = STAGES["exact copies"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t, _ in rows if not t.startswith("buy")})

    kept = STAGES["benchmark text"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(
        t for _, t, _ in rows if not t.startswith("buy") and item not in t)
    assert STAGES["benchmark text"](spark, docs.limit(0), str(tmp_path)).count() == 0
