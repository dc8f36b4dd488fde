"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by weight, up to a most number of copies of
itself.  Within a source, documents with a higher inclusion weight are expected
more often.  The whole part of a document's expected copies is certain; the rest
is its chance in a fixed-size sample: documents are ranked by random odds divided
by the odds of that chance, and the lowest ranks fill what is left of the target.

Random numbers are hashes of the rows, and all that is decided about them fits in
a table with one row per source and inclusion weight.  Applying it needs neither a
shuffle nor a rank over a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.llm.storage import small_side, stored

#: Ranks are whole numbers of 60 bits; each step towards the last one taken looks at 12 more.
_BITS, _STEP = 60, 12
#: Ranks between which the last one is searched in order.
_SORTED = 100_000


def inclusion_weight(size: Column) -> Column:
    """Longer documents are preferred: one more for each doubling of the words."""
    return F.least(F.floor(F.log2(size + 1)), F.lit(20)).cast("int") + 1


def _filled(groups: DataFrame, within: list[str], total: Column) -> DataFrame:
    """Share ``total`` out in proportion to ``rate``, each row up to its ``cap``,
    and the excess over the others again until none is above.

    If all shares grew together, rows would reach their caps by order of
    cap / rate; those that get there before the total is used up stay at it."""
    part = Window.partitionBy(*within)
    level = F.coalesce(F.try_divide("cap", "rate"), F.lit(0.0))
    so_far = part.orderBy(level)
    used = F.sum("cap").over(so_far) + level * (F.sum("rate").over(part) - F.sum("rate").over(so_far))
    full = F.col("full")
    left = total - F.coalesce(F.sum(F.when(full, F.col("cap"))).over(part), F.lit(0.0))
    rates = F.sum(F.when(~full, F.col("rate"))).over(part)
    return (groups.withColumn("full", used <= total)
            .withColumn("amount", F.when(full, F.col("cap")).otherwise(
                F.least("cap", F.try_divide(F.col("rate") * left, rates)))).drop("full"))


def measured(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``row`` (all columns of a document) with its ``source``, ``size`` in words,
    inclusion ``weight`` and random ``draw`` between 0 and 1."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return (documents.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                             size.alias("size"), ((bits + 0.5) / 2.0 ** 52).alias("draw"))
            .withColumn("weight", inclusion_weight(F.col("size"))))


def _rank() -> Column:
    """Random odds divided by inclusion odds, as a whole number of 60 bits."""
    odds = F.col("draw") / (1 - F.col("draw")) * F.try_divide(1 - F.col("chance"), F.col("chance"))
    return F.floor(odds / (1 + odds) * 2.0 ** _BITS).cast("long")


def _joined(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """A left join in which null keys are equal."""
    renamed = other.withColumnsRenamed({key: f"other_{key}" for key in keys})
    on = [rows[key].eqNullSafe(renamed[f"other_{key}"]) for key in keys]
    return rows.join(small_side(renamed), on, "left").drop(*(f"other_{key}" for key in keys))


def _last_ranks(rows: DataFrame, need: DataFrame) -> DataFrame:
    """For each source, the ``last`` rank whose documents bring the sample
    nearest to ``need`` words.

    Ranks are summed by their leading bits; only those that share the leading
    bits at which the need is met are looked at more closely."""
    shift, open_rows = _BITS, _joined(rows, need, "source").where("need is not null")
    while True:
        shift = max(0, shift - _STEP)
        bins = (open_rows.withColumn("bin", F.shiftright("rank", shift))
                .groupBy("source", "bin").agg(F.sum("size").alias("words"), F.count("*").alias("rows"),
                                              F.first("need").alias("need")))
        reached = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        crossing = stored(
            bins.withColumn("reached", reached).where("reached >= need").groupBy("source")
            .agg(F.min_by(F.struct("bin", "rows", (F.col("need") - F.col("reached") + F.col("words"))
                                   .alias("rest")), "bin").alias("at"))
            .select("source", "at.*"), "crossing")
        most = crossing.agg(F.max("rows")).first()[0] or 0
        inside = (_joined(open_rows.drop("need"), crossing, "source")
                  .where(F.shiftright("rank", shift) == F.col("bin"))
                  .select("source", "rank", "size", F.col("rest").alias("need"), "bin"))
        if most <= _SORTED or not shift:
            break
        open_rows = stored(inside.drop("bin"), "ranks")
    # Equal ranks belong to repeated rows, which are taken or left together.
    steps = inside.groupBy("source", "rank").agg(
        F.sum("size").alias("size"), F.first("need").alias("need"), F.first("bin").alias("bin"))
    total = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    below = F.shiftleft(F.col("bin"), shift) - 1
    return (steps.withColumn("taken", total - F.col("size") / 2 <= F.col("need"))
            .groupBy("source").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))),
                                              F.min(below)).alias("last")))


def mixing_plan(rows: DataFrame, weights: Sequence[int], total: float, most: float) -> DataFrame:
    """What the mix takes of each source and inclusion weight: ``certain`` copies
    of each document, and one more of those up to rank ``last`` at a ``chance``.

    ``rows`` are :func:`measured` documents, stored without their text."""
    classes = stored(rows.groupBy("source", "weight").agg(F.sum("size").alias("words")), "classes")
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rate = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("rate", rate.cast("double"))
               .withColumn("cap", most * F.col("source_size")).withColumn("all", F.lit(0)))
    sources = _filled(sources, ["all"], total * F.sum("source_size").over(Window.partitionBy("all")))
    sources = stored(sources.select("source", "source_size", F.col("amount").alias("target")), "sources")
    shares = _filled(_joined(classes, sources, "source")
                     .withColumn("cap", most * F.col("words"))
                     .withColumn("rate", F.col("words") * F.col("weight").cast("double")),
                     ["source"], F.col("target"))
    copies = F.coalesce(F.try_divide("amount", "words"), F.lit(0.0))
    shares = stored(shares.withColumn("certain", F.floor(copies + 1e-9))
                    .withColumn("chance", F.greatest(copies - F.col("certain"), F.lit(0.0)))
                    .select("source", "weight", "source_size", "target", "words", "certain", "chance"),
                    "shares")
    need = stored(shares.where("chance > 0").groupBy("source")
                  .agg(F.sum(F.col("chance") * F.col("words")).alias("need")), "need")
    ranked = (_joined(rows.select("source", "weight", "size", "draw"), shares, "source", "weight")
              .where("chance > 0").select("source", "size", _rank().alias("rank")))
    return stored(_joined(shares, _last_ranks(ranked, need), "source"), "plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes a row."""
    extra = F.when((F.col("chance") > 0) & (_rank() <= F.col("last")), 1).otherwise(0)
    return (_joined(rows, plan, "source", "weight")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("certain") + extra)
                        .otherwise(0).cast("long")))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (3, 1, 2),
                total: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them.

    Sources, in order of their names with null last, have the ``weights`` in
    turn.  They share ``total`` times all words, but none more than ``most``
    times its own.  Each source's words come to its target, give or take half a
    document.  Texts without words are never taken.  Repeated rows are taken
    equally often.  The same rows give the same mix.
    """
    rows = measured(documents)
    plan = mixing_plan(stored(rows.drop("row"), "measured"), weights, total, most)
    return (with_copies(rows, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its size and its
    source's size and target."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    rows = stored(measured(documents).withColumn("doc_id", F.col("row.doc_id")).drop("row"),
                  "measured")
    plan = mixing_plan(rows, (3, 1, 2), 1.5, 2.0)
    return with_copies(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
