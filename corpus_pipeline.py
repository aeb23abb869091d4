"""Prepare a document corpus for training, stage by stage.

Each stage takes the stored documents its predecessor kept and returns documents; the
last one returns training sequences. Results are stored between stages, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import mixing, packing, quality_model, secret_scan, shingle_join
from tripkit.llm.tables import documents, keep, pass_small_batches
from tripkit.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3, learnt from the labelled ones among them.

    Rows that share an id stay together if one of them is good enough; rows without an id stay.
    """
    pass_small_batches(spark)
    scores = quality_model.quality_scores(docs, read_table(spark, sf_dir, "labels"))
    low = keep(scores.groupBy("doc_id").agg(F.max("score").alias("score")).where("score < 0.3").select("doc_id"))
    return docs.join(low, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first stored document of each group of near-duplicates, whatever their ids."""
    pass_small_batches(spark)
    row = F.monotonically_increasing_id()  # the same in each reading of a stored table
    groups = shingle_join.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    others = keep(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")))
    return docs.withColumn("_row", row).join(others, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    pass_small_batches(spark)
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix repeats them; sources reach their target weights."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths, each from one document."""
    pass_small_batches(spark)
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
