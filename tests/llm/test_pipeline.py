import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from creditloop.llm.packing import _tokenizer
from creditloop.llm.weak_quality import fit_quality, score_quality


def test_whole_texts_come_back_from_the_sequences(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    pieces = corpus_pipeline.run(spark, small).toPandas()
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes < 4096).sum() <= 1 and sizes.max() == 4096
    assert (pieces["ids"].map(len) == pieces["length"]).all()
    texts = dict(docs.select("doc_id", "text").toPandas().itertuples(index=False))
    tokenizer = _tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    whole = pieces[(pieces["start"] == 0) & (pieces["length"] == pieces["doc_tokens"])]
    same = [np.array_equal(ids[:-1], tokenizer.encode(texts[doc], add_special_tokens=False).ids) for doc, ids in zip(whole["doc_id"], whole["ids"])]
    # Texts with masked personal data differ.
    assert len(same) > 20 and np.mean(same) > 0.5


def test_stages_keep_columns_null_ids_and_empty_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("doc_id", F.lit(None).cast("long"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == docs.columns, name
        assert after.count() > 0, name
        assert stage(spark, docs.limit(0), small).count() == 0, name
        docs = after


def test_quality_is_the_same_without_ids(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    many = docs.unionByName(docs).withColumn("row", F.monotonically_increasing_id())
    kept = []
    for table in (many, many.withColumn("doc_id", F.lit(None).cast("long"))):
        # A sample far smaller than the table, so that which rows are drawn matters.
        kept.append(score_quality(table, fit_quality(table, fit_rows=200)).where("quality_score >= 0.5").select("row").toPandas()["row"].tolist())
    assert kept[0] and kept[0] == kept[1]
