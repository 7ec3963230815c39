"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of
the tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.llm.mixing import mix_documents
from creditloop.llm.near_duplicates import first_copies
from creditloop.llm.packing import pack_documents
from creditloop.llm.personal_data import mask_personal_data
from creditloop.llm.weak_quality import fit_quality, score_quality
from creditloop.session import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_quality(docs, fit_quality(docs), score_col="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return first_copies(docs)


def mask_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources reach their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their token ids in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_copies),
    ("personal data", mask_persons),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    previous = None
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if previous:
            scratch.drop(previous)
        previous = name.replace(" ", "-")
    return STAGES[-1][1](spark, docs, sf_dir)
