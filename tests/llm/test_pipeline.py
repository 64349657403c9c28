"""The stages keep the columns of the documents, whatever these are called."""

import pytest

import corpus_pipeline


@pytest.fixture()
def tables(spark, prose, tmp_path):
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(120)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(900, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_extra_columns_with_clashing_names_pass_all_stages(spark, prose, tables):
    # made-up insults mark the toxic documents
    texts = [prose(k, 60) + (" you blorf!" if k % 4 == 0 else "") for k in range(120)]
    texts[5], texts[6], texts[7] = texts[3], prose(900, 60), texts[7] + " mail a@b.org"
    names = ["doc_id", "text", "n_chars", "row", "id", "_row", "spans", "key", "kind"]
    docs = spark.createDataFrame([(k, t, len(t or ""), *"abcdef") for k, t in enumerate([*texts, None, ""])], names)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables))
        assert docs.columns == names, name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == {k for k in range(122) if (k % 4 or k > 119) and k not in (5, 6)}
    assert kept[7]["text"].endswith(" mail <email>") and kept[7]["n_chars"] == len(kept[7]["text"])
    assert all(tuple(r)[3:] == tuple("abcdef") for r in kept.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} <= set(kept)
