"""The whole corpus pipeline on the small tables and on odd rows."""

import os
import re

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
@pytest.mark.parametrize("folder", ["odd"])
def test_stages_keep_columns_and_take_effect(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, left = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert docs.columns == columns
            left.append(docs.count())
        if i == 1:
            bodies = [re.sub(r"[\x20\x09-\x0D]", "", r.text) for r in docs.collect()]
            assert len(bodies) == len(set(bodies))
        if i == 3:
            ids = {r.doc_id for r in docs.collect()}
    assert left[0] > left[1] > left[2] > left[3] == left[4]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == ids


@needs_tokenizer
def test_sequences_follow_the_mixture(spark, tmp_path):
    rows = [(i, f"{'apple pear plum' if i % 2 else 'iron zinc lead'} {i} " * 40, "fruit" if i % 2 else "metal") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    packed = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "mixed")), "").where("start = 0").collect()
    packed.sort(key=lambda r: (r.sequence_id, r.offset))
    files = {r.doc_id: r.file for r in spark.read.parquet(str(tmp_path / "mixed")).selectExpr("doc_id", "input_file_name() AS file").collect()}
    order = [files[r.doc_id] for r in packed]
    assert len(set(order)) > 1 and order == sorted(order)
