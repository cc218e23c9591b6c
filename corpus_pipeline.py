"""Turn a table of documents into packed training sequences.

Toxic documents go first, then exact and near duplicates; credentials in what is left are masked, and the
texts are packed into sequences.  Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.llm import exact_dedup, near_duplicates, packing, secret_scan, toxicity
from fundlens.llm.common import Scratch, read_table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels under ``sf_dir``, does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.trained_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secret_scan.redacted(docs, secret_scan.fit_forest(secret_scan.starter_findings(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs, before = read_table(spark, sf_dir, "documents"), ""
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        scratch.drop(before)
        before = name
    return docs
