import os

import corpus_pipeline
from ledgerspark.sources.tables import stored


def test_every_stage_keeps_the_columns(spark, small):
    docs = given = spark.read.parquet(os.path.join(small, "documents.parquet"))
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small), name)
        left.append(docs.count())
        assert docs.columns[:len(given.columns)] == given.columns
    assert left[0] > left[1] > left[2] >= left[3] > 0
    assert {"shard", "shard_bytes"} <= set(docs.columns)
