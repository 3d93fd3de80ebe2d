"""Quality rules for documents as a short-circuit cascade.

A rule names a condition under which a document is rejected. Rules are timed
on a sample and ordered by rejections per second, so that most bad documents
leave after a cheap rule. The order changes the work and the named reason,
never which documents are kept.

All measures are built-in column functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from trackwise.llm.text import bound, words

#: Rows that costs and selectivities are estimated on.
SAMPLE_ROWS = 2000
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Characters of scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def repeat_words(tokens: Column, width: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``width`` words found twice or
    more in the text, the first place included.

    Runs are compared by 64-bit hashes. Only texts with a repeated run are
    sorted to find the places.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
                       lambda i: F.xxhash64(F.slice(tokens, i, width)))

    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(ordered, lambda o: F.sort_array(F.transform(F.filter(o, lambda x, k: (
            x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"])), lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + width - F.greatest(a["end"], i)).alias("n"), (i + width).alias("end")),
            lambda a: a["n"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(places(hashes))).otherwise(0)

    return F.when(F.size(tokens) > width, bound(runs, count)).otherwise(0).cast("long")


def measures(documents: DataFrame) -> DataFrame:
    """Add the measures that the base rules read.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal
    an earlier line; ``n_repeat_words``: see :func:`repeat_words`. A null text
    has no words. Columns that have these names already are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)

    def of_tokens(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            repeat_words(tokens).alias("n_repeat_words"))

    # generated columns keep later filters from computing the measures again
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return documents.drop(*names).select("*", F.inline(F.array(bound(words(F.col("text")), of_tokens))))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules beyond the base ones, on the measures and the text. Their limits
    lie far from ordinary prose: markup debris, tables, shouting, copied lines
    and undecodable text."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))
    letters = F.length(F.regexp_replace(text, r"\P{L}", ""))
    unspaced = F.length(text) - F.length(F.regexp_replace(text, f"[{UNSPACED}]", ""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > 3 * F.col("n_words")),
        Rule("duplicate_lines", (F.col("n_dup_lines") >= 3)
             & (2 * F.col("n_dup_lines") > F.size(F.split(text, "\n", -1)))),
        Rule("word_length", (F.col("word_chars") > 30 * F.col("n_words")) & (2 * unspaced <= letters)),
        Rule("shouting", 2 * capitals > letters),
        Rule("exclamations", 4 * (F.length(text) - F.length(F.translate(text, "!", ""))) > F.col("n_words")),
        Rule("undecodable", 100 * (F.length(text) - F.length(F.translate(text, "�", ""))) > F.length(text)),
    ]


def order_rules(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on up to ``sample_rows`` documents,
    best first. Only as many partitions are read as hold that many, and only
    these documents are measured."""
    sample = measures(documents.sparkSession.createDataFrame(documents.take(sample_rows), documents.schema)).persist()

    def timed(rejects: Column) -> tuple[int, float]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return rejected, time.perf_counter() - start

    timed(F.lit(False))  # fills the sample
    idle = timed(F.lit(False))[1]
    worth = {}
    for rule in rules:
        rejected, seconds = timed(rule.rejects)
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda r: (-worth[r.name], r.name))


def rejected_by(ordered: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, else null; later
    rules are not evaluated for it."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in ordered:
        out = out.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(rule.name))
    return out


def judge(documents: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with their measures, ``base_failed``, ``rejected_by`` and
    ``kept``. Expects ``text``; a null or blank text fails the base rules."""
    measured = measures(documents)
    ordered = order_rules(documents, rules or default_rules(), sample_rows)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("rejected_by", rejected_by([Rule("base", F.col("base_failed")), *ordered]))
            .withColumn("kept", F.col("rejected_by").isNull()))
