"""All stages of the corpus pipeline on odd rows."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, _copy int"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_odd_rows_pass_all_stages(spark, scratch):
    good = " ".join(f"the {a} of a {b} was near the {a}{b}." for a in ("river", "field", "stone", "cloud") for b in ("house", "garden", "road"))
    texts = [good, good, good + " End.", None, "", "x", "\n" * 500, "der hund und die katze " * 40]
    rows = [(k, t, "en", "web", None, 7.0, 1) for k, t in enumerate(texts)] + [(0, good, "en", "web", None, 7.0, 1), (None, good, None, None, None, None, None)]
    spark.createDataFrame([(0, 1, 0), (5, 0, 0), (7, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, given in (("odd", rows), ("none", [])):
        docs = spark.createDataFrame(given, COLUMNS)
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}{k}")
            docs = spark.read.parquet(f"{scratch}/{name}{k}")
            assert docs.columns == ([c.split()[0] for c in COLUMNS.split(", ")] if k < 3 else ["doc_id", "ids"])
            if k == 1 and given:
                kept = [r.doc_id for r in docs.collect()]
                assert kept.count(0) == 1 and not {1, 2} & set(kept) and docs.where("score <> 7").isEmpty()
        assert docs.isEmpty() == (not given)
