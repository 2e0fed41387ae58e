"""The whole pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from chartwarehouse.llm import bpe, decontaminate
from chartwarehouse.llm.tables import stored


def test_what_the_pipeline_keeps_is_clean_and_encoded(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stored(corpus_pipeline.run(spark, folder), "kept")
    assert set(documents.columns) < set(kept.columns)
    assert 0 < kept.count() < documents.count()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
    for row in bpe.decode(kept, bpe.Codec(bpe.read_ranks())).select("text", "decoded").collect():
        assert bytes(row.decoded) == (row.text or "").encode()
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontaminate.benchmark_hits(kept, benchmark).where("contaminated").count() == 0
