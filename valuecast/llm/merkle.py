"""Merkle manifest of a dataset: one root hash for all rows, and for each row a proof
that it belongs to that root.

Rows are the leaves of one tree per group, in order of their id; the groups' roots are
the leaves of a last tree.  Eight consecutive nodes make a run, and a run's digests,
joined in order and hashed, make its parent.  Every level joins the nodes to the places
of their siblings, computed from their own place.  Whoever holds a row, its proof and
the root can check the row alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.llm.storage import small_side, stored

#: Nodes to a run.
RUN = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(*values: Column) -> Column:
    """The digest of a row's values: a null counts as ``-``, anything else as its
    length in UTF-8 bytes, a colon and its text, so that no two rows read the same."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and its ``size``.

    Rows are sorted over the whole cluster, whatever the size of a tree.  A place is
    the row's own in its partition plus the rows of the tree in earlier partitions."""
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = stored(spread.withColumn("at", F.monotonically_increasing_id()), "sorted-nodes")
    spread = spread.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = spread.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return spread.join(small_side(stored(parts, "parts")), ["tree", "part"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _with_siblings(nodes: DataFrame, run: int) -> DataFrame:
    """``nodes`` with the digests of the others in their run, left to right."""
    first = F.col("place") - F.col("place") % run
    offers = (nodes.select("tree", "size", F.col("place").alias("sibling"), F.col("hash").alias("digest"), F.explode(
                  F.transform(F.sequence(F.lit(1), F.lit(run - 1)), lambda k: first + (F.col("place") + k) % run)).alias("place"))
              .where("place < size").drop("size"))
    siblings = F.transform(F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("sibling", "digest")))),
                           lambda pair: pair["digest"])
    others = [name for name in nodes.columns if name not in ("tree", "place")]
    return nodes.join(offers, ["tree", "place"], "left").groupBy("tree", "place").agg(
        *(F.first(name).alias(name) for name in others), siblings.alias("siblings"))


def _grown(leaves: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``leaves`` (``tree``, ``size``, ``place``, ``hash``, ``row``).

    Returns the leaves' ``row`` with ``tree``, ``root`` and ``path``, the siblings at each
    level from the leaf up, and the roots as ``tree`` and ``hash``."""
    largest, nodes = leaves.agg(F.max("size")).first()[0] or 0, leaves
    levels, finished = [], []
    while True:
        finished.append(nodes.where("size = 1"))
        if largest <= 1:
            break
        levels.append(stored(_with_siblings(nodes.where("size > 1"), run), "level"))
        # The first node of a run has all its siblings to the right.
        nodes = levels[-1].where(F.col("place") % run == 0).select(
            "tree", F.ceil(F.col("size") / run).alias("size"), F.floor(F.col("place") / run).alias("place"),
            F.sha2(F.concat("hash", F.array_join("siblings", "")), 256).alias("hash"))
        largest = -(-largest // run)
    roots = stored(reduce(DataFrame.unionByName, (part.select("tree", "hash") for part in finished)), "roots")

    step = "struct<slot: int, siblings: array<string>>"
    def lone(part: DataFrame) -> DataFrame:
        return part.withColumn("root", F.col("hash")).withColumn("path", F.array().cast(f"array<{step}>"))

    above = lone(finished.pop())
    while levels:
        upper = above.select("tree", F.col("place").alias("parent"), "root", F.col("path").alias("rest"))
        own = F.struct((F.col("place") % run).cast("int").alias("slot"), "siblings").cast(step)
        level = levels.pop().withColumn("parent", F.floor(F.col("place") / run)).join(upper, ["tree", "parent"])
        above = level.withColumn("path", F.concat(F.array(own), "rest")).drop("parent", "rest", "siblings", "size").unionByName(
            lone(finished.pop()).drop("size"))
        if levels:
            above = stored(above, "paths")
    return above, roots


def with_proofs(rows: DataFrame, tree: str, order: str, leaf: str, run: int = RUN) -> DataFrame:
    """``rows`` with ``subroot`` (of the tree of their value of ``tree``), ``root`` and
    ``proof``, the ``slot`` and ``siblings`` at each level up to the root.

    ``leaf`` names the column of digests.  Leaves ascend by ``order``, nulls first, and by
    digest where that is equal; trees ascend by the bytes of their value, null first.  A
    lone node is its own root.  Repeated rows are leaves of their own.  An empty table has
    no root.  Input columns named as the new ones are replaced.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = stored(rows.select(F.coalesce(F.concat(F.lit("1"), F.col(tree).cast("string")), F.lit("0")).alias("tree"),
                                F.col(order).alias("id"), F.col(leaf).alias("hash"), F.struct(*kept).alias("row")), "leaves")
    below, subroots = _grown(_placed(leaves, "id", "hash").drop("id"), run)
    tops, _ = _grown(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "hash"), "row"), run)
    tops = stored(tops.select(F.col("row").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest")), "tops")
    return below.join(small_side(tops), "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.array_join(F.slice(step["siblings"], F.lit(1), step["slot"]), ""), digest,
        F.array_join(F.slice(step["siblings"], step["slot"] + 1, F.size(step["siblings"])), "")), 256))


def proof_hash(proof: Column) -> Column:
    """One digest for all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), ""), 256)


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and whether it notices a change.

    Every document gets its ``leaf``, its language's ``subroot``, the ``root`` and the
    digest of its proof.  Then about a third of them, chosen by a checksum of their id,
    have the letters A-Z of their text lower-cased.  ``folded_root`` follows from what
    the document is now; it is ``verified`` if that is still the root."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    about = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select("doc_id", "lang", leaf_hash(*about, F.col("text")).alias("leaf"),
                            leaf_hash(*about, changed).alias("now"))
    return with_proofs(rows, "lang", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
        folded(F.col("now"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
