"""Search for benchmark items inside documents.

An item is short and a document may be long, so their similarity says little;
what counts is the share of the item's word shingles that the document contains.
Items are partitioned by size, and each partition has its own length of MinHash
sketch: the smallest hashes of an item's shingles, one more than a matching
document may lack.  A match therefore always meets the sketch.  Documents that
meet one are then checked against the item's actual shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import small_side, stored

#: Words in a shingle, and the percentage of an item's shingles that is a match.
WIDTH, PERCENT = 5, 80


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and layout
    don't hide a passage."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _windows(words: Column, width: Column, of: str) -> Column:
    """All runs of ``width`` words as hashes or as text."""
    def run(k: Column) -> Column:
        if of == "text":
            return F.concat_ws(" ", F.slice(words, k + 1, width))
        return F.xxhash64(width, *(F.when(width > j, F.get(words, k + j)) for j in range(WIDTH)))
    return F.when(F.size(words) < width, F.array().cast(
        "array<string>" if of == "text" else "array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - width), run))


def _sketched(benchmark: DataFrame, percent: int) -> DataFrame:
    """Items with their shingles and, by partition of size, their sketch."""
    width = F.least(F.size("words"), F.lit(WIDTH))
    items = (benchmark.select(F.xxhash64("text").alias("item_key"), plain_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0).dropDuplicates(["item_key"])
             .withColumn("width", width)
             .withColumn("hashes", F.sort_array(F.array_distinct(
                 _windows(F.col("words"), F.col("width"), "hash"))))
             .withColumn("shingles", F.array_distinct(
                 _windows(F.col("words"), F.col("width"), "text"))))
    partition = F.ceil(F.log2(F.size("hashes"))).cast("int")
    largest = F.pow(F.lit(2), F.col("partition"))
    length = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    return (items.withColumn("partition", partition)
            .withColumn("sketch", F.slice("hashes", 1, length)))


def _matches(documents: DataFrame, benchmark: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_key`` and the numbers of shingles."""
    items = stored(_sketched(benchmark, percent), "items")
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    widths = [row["width"] for row in items.select("width").distinct().collect()]
    sketches = small_side(items.select("item_key", F.explode("sketch").alias("hash")))
    hashes = F.concat(F.array().cast("array<long>"),
                      *(_windows(F.col("words"), F.lit(width), "hash") for width in widths))
    found = (docs.select("text_key", plain_words(F.col("text")).alias("words"))
             .select("text_key", F.explode(hashes).alias("hash"))
             .join(sketches, "hash").select("text_key", "item_key").distinct())
    found = small_side(stored(found, "candidates"))
    shared = F.size(F.array_intersect(
        "shingles", _windows(F.col("words"), F.col("width"), "text")))
    return (docs.join(found, "text_key")
            .select("doc_id", "text_key", "item_key", plain_words(F.col("text")).alias("words"))
            .join(items.select("item_key", "width", "shingles"), "item_key")
            .select("doc_id", "text_key", "item_key", shared.cast("long").alias("shared"),
                    F.size("shingles").alias("all"))
            .where(100 * F.col("shared") >= percent * F.col("all")))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame,
                           percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item of whose five-word shingles it
    contains at least ``percent`` per cent.

    Returns ``doc_id``, ``item_id``, ``shared`` (shingles found) and
    ``containment`` (their share), once for every row of ``documents``.  An item
    with fewer words is one shingle.  Null or blank texts match nothing, and
    items without a word are not searched for.  Pairs name items by ``item_id``, so
    those without one are left out.  Repeated items give one pair.
    """
    ids = benchmark.where("item_id is not null").select("item_id", F.xxhash64("text").alias("item_key")).distinct()
    return (_matches(documents, benchmark, percent).join(small_side(stored(ids, "ids")), "item_key")
            .select("doc_id", "item_id", "shared",
                    (F.col("shared") / F.col("all")).alias("containment")))


def without_leaks(documents: DataFrame, benchmark: DataFrame,
                  percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with or without an
    ``item_id``, unchanged."""
    leaks = stored(_matches(documents, benchmark, percent).select("text_key").distinct(), "leaks")
    return (documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
            .join(small_side(leaks), "text_key", "left_anti").select("row.*"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated_documents(spark.read.parquet(f"{root}/documents.parquet"),
                                  spark.read.parquet(f"{root}/benchmark.parquet"))
