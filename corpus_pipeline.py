"""Prepare training texts: drop poor texts, near copies, repeated passages and leaked benchmarks, then mix sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm import decontamination, mixing, passages, quality_classifier, similarity_join
from caresheet.llm.storage import landed, table

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, gives a quality of ``LEAST_QUALITY`` or more."""
    labelled = quality_classifier.labelled_texts(docs, table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_texts(docs, quality_classifier.train_classifier(labelled), "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies (80 % of five-word shingles).

    Repeated rows are one document. Rows without a ``doc_id`` all stay.
    """
    linked = similarity_join.link_documents(docs)
    others = linked.where("component_id != doc_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.where("doc_id is not null").join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(
        ["doc_id", "text"]).unionByName(unnamed)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that another document has as well."""
    cut = passages.cut_passages(docs, landed(passages.repeated_passages(docs), "passages"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item in their text."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training texts in which the sources weigh 1, 2, 3, 1, 2, 3 and so on; documents repeat where a source is small."""
    return mixing.mixed_texts(mixing.mix_sources(docs, F.col("rank") % 3 + 1))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training texts made from the documents in ``sf_dir``; each stage's result is written to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
