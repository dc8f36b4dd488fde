"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, whatever the order, so the order is
free to save work: each rule's cost and the share of documents it rejects are
measured on a sample, and the rules run by rejections per second.  A document
that one rule rejects is spared the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.words import word_array

#: Documents in the sample that only decides the order of the rules.
SAMPLE_ROWS = 2000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words that stand in a window of ``width`` words found at least twice.

    Equal windows become neighbours when sorted; the places of those that have
    an equal neighbour are then put in order to count the words they cover."""
    def covered(ordered: Column) -> Column:
        def repeats(window: Column, k: Column) -> Column:
            return ((window["hash"] == F.get(ordered, k - 1)["hash"])
                    | (window["hash"] == F.get(ordered, k + 1)["hash"]))
        places = F.sort_array(F.transform(F.filter(ordered, repeats), lambda w: w["place"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last"))
        return F.aggregate(places, start, lambda seen, place: F.struct(
            (seen["words"] + F.least(F.lit(width), place - seen["last"])).alias("words"),
            place.alias("last")), lambda seen: seen["words"])

    def among(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(_once(F.sort_array(placed), covered)))

    def count(held: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(held) - width),
                              lambda k: F.xxhash64(*(F.get(held, k + j) for j in range(width))))
        return F.when(F.size(held) < width, 0).otherwise(_once(windows, among))

    return _once(words, count)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, as expressions on a text and its words."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _once(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
    }


def rules(of: dict[str, Column]) -> dict[str, Column]:
    """Each rule's name and the condition under which it rejects."""
    return {
        "few words": of["n_words"] < 50,
        "repeated words": 100 * of["n_repeat_words"] > 50 * of["n_words"],
        "symbols": 100 * of["n_symbols"] > 10 * of["n_words"],
        "capitals": 100 * of["n_capitals"] > 40 * of["word_chars"],
        "repeated lines": 100 * of["n_dup_lines"] > 10 * of["n_words"],
    }


def cascade_order(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second on a sample of ``documents``,
    which is drawn from the whole table."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    text = F.coalesce("text", F.lit(""))
    sample = (documents.select(text.alias("text")).sample(share, seed=1)
              .withColumn("words", word_array(F.col("text"))).persist())
    sample.count()
    value = {}
    for name, rejects in rules(measures(F.col("text"), F.col("words"))).items():
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        value[name] = rejected / (time.monotonic() - began)
    sample.unpersist()
    return sorted(value, key=value.get, reverse=True)


def _kept(of: dict[str, Column], order: list[str]) -> Column:
    conditions, verdict = rules(of), F.lit(True)
    for name in reversed(order):
        verdict = F.when(conditions[name], False).otherwise(verdict)
    return verdict


def quality_verdicts(documents: DataFrame, report: bool = False) -> DataFrame:
    """Add ``kept`` to ``documents``: false if any rule rejects the text.

    With ``report`` the measures are added too (long columns, computed for
    every row); without it each is computed only if the cascade gets that far.
    A column that already has one of these names is replaced.  A null or blank
    text has no words and is rejected.  Repeated rows get equal verdicts.
    """
    order = cascade_order(documents)
    text = F.coalesce("text", F.lit(""))
    rows = (documents.select(F.struct("*").alias("row"), text.alias("text"))
            .withColumn("words", word_array(F.col("text"))))
    found = measures(F.col("text"), F.col("words"))
    if report:
        rows = rows.select("row", *(value.cast("long").alias(name)
                                    for name, value in found.items()))
        found = {name: F.col(name) for name in found}
    added = [*found, "kept"] if report else ["kept"]
    rows = rows.withColumn("kept", _kept(found, order))
    return rows.select(*(F.col("row")[name].alias(name) for name in documents.columns
                         if name not in added), *added)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document.  ``base_failed`` says whether the
    two basic rules, on length and repetition, already reject it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    basic = rules({name: F.col(name) for name in measures(F.lit(""), F.array())})
    return (quality_verdicts(documents, report=True)
            .withColumn("base_failed", basic["few words"] | basic["repeated words"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept"))
