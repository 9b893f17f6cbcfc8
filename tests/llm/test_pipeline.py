"""The pipeline's stages on odd rows, one after the other."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [" ".join(f"w{d}x{i}" for i in range(80)) for d in range(12)]
    texts += [texts[0], texts[1].replace("w1", "start") + " " + passage, passage + " " + texts[1].replace("w1", "end"),
              None, "", "\ufffd " + passage + " \ufffd end", "long \ufffd text " * 50_000]
    folder = str(tmp_path)
    clashing = ["severity", "n_deleted", "changed", "whole", "kept", "removed", "n_bytes", "gone_lines", "bytes", "spans_of",
                "spans", "document", "line", "rank", "group_id", "a.b"]
    documents(texts).select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in clashing]).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    for row in docs.collect():
        assert [row[c] for c in clashing] == [f"{c}{row.doc_id}" for c in clashing]
        assert row.n_chars is None or row.n_chars == len(row.text)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert all(kept[i] == texts[i] for i in range(12))
    assert kept[17] == "\ufffd\ufffd end"  # genuine replacement characters stay
    assert "shared30" not in kept[13] + kept[14] and kept[13].startswith("startx0 startx1")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == len(kept)
