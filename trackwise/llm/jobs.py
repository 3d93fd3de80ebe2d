"""Corpus jobs of ``(spark, tables_folder)``: each applies one operator to a
whole stored table and returns its result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trackwise.llm import (
    bpe, chat, hard_negatives, html_text, licenses, mixing, near_duplicates, quality_model, quality_rules,
    repeated_passages, resampling, token_counts, top_k,
)
from trackwise.llm.text import BLANKS, written
from trackwise.sources.tables import read_table


def word_tokenizer() -> str:
    """Path of the word-level BPE file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests
    that two tokenizer versions can be compared by.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by a space) and ``decoded_sha256``. A null text counts as empty.
    """
    tokenizer = bpe.load_tokenizer(spark, word_tokenizer())
    documents = read_table(spark, tables, "documents")
    encoded = documents.select("doc_id", bpe.encode("text", tokenizer).alias("token_ids"))
    return encoded.withColumn("decoded", bpe.decode("token_ids", tokenizer)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_weight() -> Column:
    """Weights 5, 2, 1 in turn over the sources by name."""
    return F.element_at(F.array(*map(F.lit, (5, 2, 1))), F.col("source_rank") % 3 + 1)


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(BLANKS.replace("[", "[^"))).cast("long")


def sized_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words and the seeded order of the mix."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                            mixing.order_key("doc_id", "text").alias("order_key"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix takes that is as large as all
    documents, weighs sources 5, 2, 1 in turn and repeats none more than three
    times.

    Columns: ``doc_id``, ``size`` (words; a null text has none),
    ``source_size``, ``target`` of its source and ``taken``.
    """
    sized = written(sized_documents(read_table(spark, tables, "documents")), "document_sizes")
    return mixing.with_plan(sized, mixing.plan_mix(sized, source_weight())).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document.

    Columns: ``doc_id``, the measures of :func:`quality_rules.measures`,
    ``base_failed``, ``kept`` and ``rejected_by``.
    """
    return quality_rules.judge(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by")


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """License statements of every document.

    Columns: ``doc_id``, ``n_words``; for the base phrases ``n_base`` (places),
    ``first_word`` and ``last_word`` (where the first and the last begin,
    counted from 0) and ``base_labels``; ``labels`` with those of all rules;
    ``score``: how certain the surest match is. Labels are sorted and joined
    by commas. A text without matches has empty labels and null places.
    """
    found = licenses.detect(read_table(spark, tables, "documents"))
    base = F.filter("matches", lambda m: m["rank"] < len(licenses.BASE))
    base_labels = F.array_distinct(F.transform("base", lambda m: m["label"]))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.array_union(base_labels, "found.labels")).alias("labels"), F.col("found.score").alias("score"))


#: Scores from which a document counts as good.
GOOD_SCORE = 0.3


def held_out() -> Column:
    """Rows kept from training: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model_of(spark: SparkSession, tables: str) -> quality_model.AdditiveModel:
    """The quality model of the stored documents and labels."""
    labels = read_table(spark, tables, "labels").where(~held_out())
    return quality_model.train(read_table(spark, tables, "documents"),
                               labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document.

    Columns: ``doc_id``, ``held_out`` (not trained on), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.3).
    """
    model = quality_model_of(spark, tables)
    return (read_table(spark, tables, "documents")
            .select("doc_id", held_out().alias("held_out"), quality_model.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 vectors with the largest inner product for every vector whose
    id is divisible by 100, on components rounded down to 1/1024.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors = read_table(spark, tables, "embeddings").select(
        F.col("vec_id").alias("id"), top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.search(vectors, vectors.where(F.col("id") % 100 == 0)).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored page: ``page_id``, ``url``, ``text`` and its
    length ``n_chars``."""
    pages = read_table(spark, tables, "pages")
    return pages.select("page_id", "url", html_text.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept``: whether the document is the one with that id.
    """
    groups = near_duplicates.group(read_table(spark, tables, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def token_counts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and how many are left once lines that repeat
    an earlier line are deleted.

    Columns: ``doc_id``, ``n_tokens``, ``n_tokens_left`` and
    ``encoded_again``: characters that had to be encoded for the edits.
    """
    tokenizer = bpe.load_tokenizer(spark, word_tokenizer())
    documents = read_table(spark, tables, "documents")
    counts = token_counts.recount("text", token_counts.repeated_lines, tokenizer)
    return documents.select("doc_id", counts.alias("c")).select(
        "doc_id", F.col("c.before").alias("n_tokens"), F.col("c.after").alias("n_tokens_left"), "c.encoded_again")


def chat_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored conversation as a legal transcript; see
    :func:`chat.transcripts`."""
    return chat.transcripts(read_table(spark, tables, "conversations"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A seeded draw of 5 % of the documents of 20 words or more, the likelier
    the more their word runs resemble those of the benchmark texts.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (null for documents that were not drawn).
    """
    return resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once all passages are removed that stand
    in more than one place, in windows of 35 words.

    Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, a
    digest of the words left.
    """
    found = repeated_passages.find_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", word_count(F.col("text")).alias("n_words"), removed.alias("n_removed"),
                        F.sha2(repeated_passages.without("text", "repeats"), 256).alias("kept_sha256"))


def hard_negative_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every vector
    whose id is divisible by 50, on components rounded down to 1/256. The
    labels of every seventh vector are shifted, as mislabelled rows would be.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), top_k.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 50 == 0)
