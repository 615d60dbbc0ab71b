"""The five stages one after the other."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import made_up_rows


def test_stages_keep_one_of_each_text(spark, tmp_path):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    near = 6 + 4 + 1  # near copies, copies and the same text in capitals
    assert len(rows) - near - 4 <= packed <= len(rows) - near


def test_odd_tables_pass_all_stages(spark, tmp_path):
    rows = [(i, t, "kept") for i, t in made_up_rows()]
    rows += [(None, "no id", ""), (*rows[0][:2], "again"), (5000, "token = abcdefghijklmnop made up for the test", "")]
    for name, some in (("odd", rows), ("empty", [])):
        folder = tmp_path / name
        spark.createDataFrame(some, "doc_id long, text string, secrets string").write.parquet(str(folder / "documents.parquet"))
        labels = [(i, 1) for i in {r[0] for r in some} if i is not None]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
        packed = {r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect()}
        assert packed <= {r[0] for r in some} - {None}
        assert (5000 in packed) == bool(some)
