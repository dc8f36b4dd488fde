"""Similarity join on word shingles: groups of documents linked by a Jaccard
similarity of at least a given percentage, found exactly.

The join treats small and large sets differently:

* **Small sets** enumerate subsets.  Two sets that link share a subset that
  lacks only a few elements of either, so each small set lists its subsets of
  those sizes; a shared one proves the link by sizes alone.
* **Large sets** are found by inverted lists.  Each set lists its rarest
  shingles, so many that two linked sets must share one.  Sets that meet in a
  list are compared by a short histogram, which rules out nearly all chance
  meetings, and the rest are compared whole.

The size at which to change over is the one with the lowest total cost, taken
from the number of sets of each size.  Equal sets count as one throughout, and
a group of near copies is compared in blocks of bounded size, so neither ever
meets in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from valuecast.llm.components import connected_components
from valuecast.llm.storage import small_batches, small_side, stored
from valuecast.llm.words import WHITE_SPACE, folded_words, shingle_hashes

#: Shingles are counted in this many buckets; the counts only order the
#: shingles from rare to frequent, so sharing a bucket costs time, not links.
COUNT_BITS = 20
_SLICES = 64
#: Sets up to this size may enumerate subsets.
MOST_ENUMERATED = 40
#: Numbers in a set's histogram; with fewer, long texts would all look alike.
_BARS = 256
#: Sets, and bytes of whole sets, in one block that is compared at once.
BLOCK_SETS, BLOCK_BYTES = 2_000, 16_000_000


def _spare(size: int, percent: int) -> int:
    """Elements that a set of this size may lack in common with a linked one."""
    return size * (100 - percent) // 100


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """Over all documents, the number of shingles that fall in each bucket.

    Tasks send one array each; sums are taken in two steps so that no task
    adds up those of the whole job."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = shingle_hashes(folded_words(text), width)
                np.add.at(total, (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        yield pd.DataFrame({
            "slice": range(_SLICES), "lane": TaskContext.get().partitionId() % 256,
            "counts": [zlib.compress(part.tobytes(), 1) for part in np.split(total, _SLICES)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(part), np.int64) for part in rows["counts"])
        return rows.head(1).assign(counts=[zlib.compress(total.tobytes(), 1)])

    schema = "slice int, lane int, counts binary"
    sums = (docs.select("text").mapInPandas(count, schema)
            .groupBy("slice", "lane").applyInPandas(add, schema)
            .groupBy("slice").applyInPandas(add, schema).collect())
    total = np.zeros((_SLICES, (1 << COUNT_BITS) // _SLICES), np.int64)
    for row in sums:
        total[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return total.ravel()


def enumeration_limit(sets_by_size: dict[int, int], percent: int) -> int:
    """Sets smaller than the returned size enumerate subsets.

    Enumerating costs a row for each subset; a list costs a row for each rare
    shingle, and the set itself for the comparison.  Sets just below the limit
    do both, to meet the larger ones."""
    def subsets(size: int) -> int:
        return sum(comb(size, k) for k in range(_spare(size, percent) + 1))

    def cost(limit: int) -> int:
        both = (limit * percent + 99) // 100
        return sum(count * ((subsets(size) if size < limit else 0)
                            + (_spare(size, percent) + 1 + size if size >= both else 0))
                   for size, count in sets_by_size.items())

    return min(range(MOST_ENUMERATED + 1), key=lambda limit: (cost(limit), -limit))


def _profiles(docs: DataFrame, width: int, percent: int, limit: int,
              counts: np.ndarray) -> DataFrame:
    """One row per document: its set's size, key and histogram, the subsets it
    enumerates (with the number of elements each lacks) and its rare shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    both = (limit * percent + 99) // 100

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_hashes(folded_words(text), width)
                size, rare, subsets, lacking = len(found), [], [], []
                if size >= both and size:
                    bucket = (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                    first = np.lexsort((found, frequency[bucket]))[:_spare(size, percent) + 1]
                    rare = found[first].view(np.int64)
                if 0 < size < limit:
                    elements = found.tolist()
                    whole = sum(elements)
                    for k in range(_spare(size, percent) + 1):
                        keys = [(whole - sum(out)) % (1 << 64)
                                for out in combinations(elements, k)]
                        subsets += keys
                        lacking += [k] * len(keys)
                bars = np.bincount((found % np.uint64(_BARS)).astype(np.int64), minlength=_BARS)
                rows.append((size, xxh3_64_intdigest(found.tobytes()) if size else 0,
                             np.minimum(bars, 32767).astype(np.int16).tobytes(), rare, np.array(subsets, np.uint64).view(np.int64), lacking))
            sizes, keys, bars, rare, subsets, lacking = zip(*rows, strict=True) if rows else ([],) * 6
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"],
                "size": sizes, "set_key": np.array(keys, np.uint64).view(np.int64),
                "bars": bars, "rare": rare, "subsets": subsets, "lacking": lacking})

    # Ids travel as text: pandas would turn a column with nulls into floats.
    return (docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        profile, "doc_id string, row_key long, size int, set_key long, "
        "bars binary, rare array<long>, subsets array<long>, lacking array<int>")
        .withColumn("doc_id", F.col("doc_id").cast("long")))


def _links_by_subsets(profiles: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share an enumerated subset.  All that share one
    are linked to the set that lacks the fewest elements, if to any."""
    rows = (profiles.where(F.size("subsets") > 0)
            .select("set_key", "size", F.explode(F.arrays_zip("subsets", "lacking")).alias("s"))
            .select("set_key", F.col("s.subsets").alias("subset"),
                    F.col("s.lacking").alias("lacking"),
                    (F.col("size") - F.col("s.lacking")).alias("common"))
            .distinct())
    closest = (rows.groupBy("subset", "common")
               .agg(F.min(F.struct("lacking", "set_key")).alias("closest"),
                    F.count("*").alias("sets")).where("sets > 1").drop("sets"))
    linked = (100 * F.col("common")
              >= percent * (F.col("common") + F.col("lacking") + F.col("closest.lacking")))
    return (rows.join(closest, ["subset", "common"])
            .where(linked & (F.col("set_key") != F.col("closest.set_key")))
            .select(F.col("set_key").alias("a"), F.col("closest.set_key").alias("b")))


def _slices(n: int, step: int = 256) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, n, step))


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first one that it is
    linked to, directly or through others."""
    np.fill_diagonal(linked, True)
    first, last = np.arange(len(linked), dtype=np.int32), np.int32(len(linked))
    while True:
        lower = np.concatenate([np.where(linked[rows], first, last).min(axis=1)
                                for rows in _slices(len(linked))])
        if (lower == first).all():
            return first
        first = lower


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set, the first one in the list that it is linked to, directly
    or through others.  Common elements are counted by products of incidence
    matrices, for one range of elements after the other and a few hundred sets at a
    time, so that only the counts take more than a few megabytes."""
    sizes = np.array([len(s) for s in sets])
    common, wide = np.zeros((len(sets),) * 2, np.float32), 512
    ranges = int(sizes.sum()) // 150_000 + 1
    bounds = np.array([k * (2**64 // ranges) for k in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, bounds), len(s)] for s in sets])
    for k in range(ranges):
        row = np.repeat(np.arange(len(sets)), cuts[:, k + 1] - cuts[:, k])
        _, column, count = np.unique(np.concatenate([s[a:b] for s, a, b in zip(sets, cuts[:, k], cuts[:, k + 1])]),
                                     return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
            here = slice(*np.searchsorted(column, (start, start + wide)))
            holds = np.zeros((len(sets), min(wide, int(column[-1]) + 1 - start)), np.float32)
            holds[row[here], column[here] - start] = 1
            for rows in _slices(len(sets)):
                common[rows] += holds[rows] @ holds.T
    linked = np.empty(common.shape, bool)
    for rows in _slices(len(sets), 64):
        both = common[rows].astype(np.int64)
        linked[rows] = 100 * both >= percent * (sizes[rows, None] + sizes - both)
    del common, both
    return first_reached(linked)


def _dealt(members: DataFrame, weight: Column) -> DataFrame:
    """Deal each ``head``'s members out in blocks of about one ``weight``, and
    add a row for every pair of blocks they belong to."""
    blocks = (members.groupBy("head").agg(F.sum(weight).alias("weight"))
              .select("head", F.ceil("weight").cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    return (members.join(blocks, "head").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("blocks", "own", "other"))


def _by_blocks(dealt: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each pair of blocks.  There are many small
    ones, so they are cut from sorted rows rather than passed one by one."""
    keys = ["head", "low", "high"]

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            values = batch[keys].to_numpy()
            starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
            found = [compare(batch.iloc[a:b]) for a, b in pairwise(starts)]
            if found:
                yield pd.concat(found, ignore_index=True)
            rest = batch.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield compare(rest)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(groups, schema)


def may_link(bars: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked to each other, by their histograms: two sets
    differ in at least as many elements as their bars do."""
    likely = np.zeros((len(sizes),) * 2, bool)
    for start in range(0, len(sizes), 16):
        rows = slice(start, start + 16)
        differ = np.abs(bars[rows, None] - bars[None]).sum(axis=2, dtype=np.int64)
        both = sizes[rows, None] + sizes[None]
        likely[rows] = (100 + percent) * differ <= (100 - percent) * both
    return likely


def _joined(keys: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    """Links from each set to the first one that it reaches."""
    other = first != np.arange(len(keys))
    return pd.DataFrame({"a": keys[other], "b": keys[first[other]]})


def _links_by_lists(docs: DataFrame, profiles: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """Links between sets that meet in an inverted list.

    All lists with the same first set form a group, which is compared by
    histograms.  Sets that these leave connected are then compared whole."""
    holders = stored(profiles.where(F.size("rare") > 0).groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("size").alias("size"),
        F.first("bars").alias("bars"), F.first("rare").alias("rare")), "holders")
    lists = holders.select(F.explode("rare").alias("shingle"), "set_key")
    heads = (lists.groupBy("shingle").agg(F.min("set_key").alias("head"),
                                          F.count("*").alias("sets"))
             .where("sets > 1").drop("sets"))
    members = stored(lists.join(heads, "shingle").select("head", "set_key").distinct(), "members")

    def likely(rows: pd.DataFrame) -> pd.DataFrame:
        bars = np.frombuffer(b"".join(rows["bars"]), np.int16).reshape(-1, _BARS)
        close = may_link(bars, rows["size"].to_numpy(np.int64), percent)
        return _joined(rows["set_key"].to_numpy(), first_reached(close))

    compared = members.join(holders.select("set_key", "size", "bars"), "set_key")
    near = _by_blocks(_dealt(compared, F.lit(1 / BLOCK_SETS)), likely, "a long, b long")
    members = stored(connected_components(near)
                     .select(F.col("component").alias("head"), F.col("node").alias("set_key"))
                     .join(holders.select("set_key", "row_key", "size"), "set_key"), "likely")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_hashes(folded_words(text), width).tobytes()
                     for text in batch["text"]]
            yield batch[["set_key"]].assign(shingles=found)

    sets = (docs.join(small_side(members.select("set_key", "row_key")), "row_key")
            .select("set_key", "text").mapInPandas(whole, "set_key long, shingles binary")
            .dropDuplicates(["set_key"]))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(found, np.uint64) for found in rows["shingles"]]
        return _joined(rows["set_key"].to_numpy(), linked_sets(sets, percent))

    weight = F.greatest(F.lit(1 / BLOCK_SETS), 8 * F.col("size") / BLOCK_BYTES)
    return _by_blocks(_dealt(members.drop("row_key"), weight).join(sets, "set_key"), linked,
                      "a long, b long")


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``size`` of its set, and
    ``group``, which is null without words."""
    docs = documents.select("doc_id", "text", _row_key())
    words = F.size(F.split("text", WHITE_SPACE))
    by_size = {row["size"]: row["count"] for row in
               docs.select(F.greatest(words - width + 1, F.lit(1)).alias("size"))
               .where(F.col("size") <= MOST_ENUMERATED).groupBy("size").count().collect()}
    limit = enumeration_limit(by_size, percent)
    with small_batches(documents.sparkSession):
        profiles = stored(_profiles(docs, width, percent, limit, _shingle_counts(docs, width)),
                          "profiles")
        links = (_links_by_subsets(profiles, percent)
                 .union(_links_by_lists(docs, profiles, width, percent)))
        groups = stored(connected_components(links), "groups")
    return (profiles.select("doc_id", "row_key", "size", "set_key")
            .join(groups, profiles["set_key"] == groups["node"], "left")
            .select("doc_id", "row_key", "size",
                    F.when(F.col("size") > 0, F.coalesce("component", "set_key"))
                    .alias("group")))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def jaccard_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are linked by a
    Jaccard similarity of at least ``percent`` per cent, directly or through
    other documents.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group.  A text with fewer
    words is one shingle.  Null or blank texts have no shingles and are linked
    with nothing.  Repeated rows are copies of each other.  A row without a
    ``doc_id`` takes part in its group but never names it.
    """
    placed = _grouped(documents, width, percent)
    names = (placed.where("`group` is not null").groupBy("group")
             .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("members"))
             .where("members > 1").drop("members"))
    return (placed.join(names, "group", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("smallest", "doc_id").alias("component_id")))


def without_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of :func:`jaccard_groups`: that
    with the smallest ``doc_id`` (rows without one come last).  Rows without
    words are all kept.  All columns stay as they are."""
    placed = stored(_grouped(documents, width, percent).where("`group` is not null"), "placed")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    chosen = (placed.groupBy("group").agg(F.min_by("row_key", order).alias("chosen"),
                                          F.count("*").alias("members")).where("members > 1"))
    fate = stored(placed.join(chosen, "group").groupBy("row_key").agg(
        F.bool_or(F.col("row_key") == F.col("chosen")).alias("stays"),
        F.count("*").alias("times")).where("not stays or times > 1"), "fate")
    rows = (documents.select(F.struct("*").alias("row"), _row_key())
            .join(small_side(fate), "row_key", "left"))
    once = rows.where("stays").groupBy("row_key").agg(F.first("row").alias("row"))
    return rows.where("stays is null").select("row.*").union(once.select("row.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word
    shingles, for removing near copies."""
    return jaccard_groups(spark.read.parquet(f"{root}/documents.parquet"),
                          width=3, percent=90)
