"""Prepares a corpus of documents for training, stage by stage.

Every stage takes ``(spark, docs, tables_folder)`` and returns a table, which
is stored before the next stage reads it. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackwise.llm import bpe, jobs, mixing, near_duplicates, quality_model, quality_rules
from trackwise.llm.text import written
from trackwise.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns that the stages do not read in one, so that
    none of them is taken for a measure of the same name."""
    read = ("doc_id", "text", "source")
    others = [docs[c] for c in docs.columns if c not in read]
    return docs.select(*read, F.struct(F.lit(None).cast("boolean").alias("_"), *others).alias("_others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text", "source") else F.col("_others")[c].alias(c) for c in columns])


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality model takes for good ones."""
    model = jobs.quality_model_of(spark, tables)
    return docs.where(quality_model.score(docs["text"], model) >= jobs.GOOD_SCORE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return unpacked(quality_rules.judge(packed(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word
    shingles: the one with the smallest id, once."""
    return unpacked(near_duplicates.keep_one(packed(docs)), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    sized = written(jobs.sized_documents(docs), "document_sizes")
    plan = mixing.plan_mix(sized, jobs.source_weight())
    measured = packed(docs).withColumns({"size": jobs.word_count(F.col("text")), "order_key": mixing.order_key("doc_id", "text")})
    return unpacked(mixing.repeated(mixing.with_plan(measured, plan)), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the documents' token ids, in place of older ones."""
    tokenizer = bpe.load_tokenizer(spark, jobs.word_tokenizer())
    return docs.withColumn("token_ids", bpe.encode("text", tokenizer))


STAGES = [
    ("quality_model", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents after all stages."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name)
    return docs
