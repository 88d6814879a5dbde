import os

import pytest
from conftest import tables_dir

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, scale):
    docs = spark.read.parquet(f"{tables_dir(scale)}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_dir(scale))
        assert kept.dtypes == docs.dtypes
        docs = kept.persist()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]


def test_run_packs_what_is_left(spark):
    rows = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert {"doc_id", "sequence_id", "offset"} <= set(rows.columns) and rows.count() > 0


def test_empty_documents(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"))
        (table.limit(0) if name == "documents" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
