"""Streaming queries over finance and casino rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from valuecast.functions import exact_sum
from valuecast.streaming.upsert import upsert

ENTITY = "client_id"
HOUR = "timestamp_hour"


def lifetime_totals(rows: DataFrame) -> DataFrame:
    """Running lifetime deposit and withdrawal totals per player."""
    return rows.groupBy(ENTITY).agg(
        F.count("*").alias("rows"),
        F.coalesce(exact_sum("deposit_amount_eur").cast("double"), F.lit(0.0)).alias("deposit_total"),
        F.count("deposit_amount_eur").alias("deposit_count"),
        F.coalesce(exact_sum("withdrawal_amount_eur").cast("double"), F.lit(0.0))
        .alias("withdrawal_total"),
        F.count("withdrawal_amount_eur").alias("withdrawal_count"))


def casino_hourly_totals(rows: DataFrame) -> DataFrame:
    """Per player and hour: stake, winnings, spins and bonus rows.  Late
    rows update their own hour; nothing is dropped for lateness."""
    return rows.groupBy(ENTITY, HOUR).agg(
        F.count("*").alias("rows"),
        F.coalesce(exact_sum("stake").cast("double"), F.lit(0.0)).alias("stake_sum"),
        F.coalesce(exact_sum("winnings").cast("double"), F.lit(0.0)).alias("winnings_sum"),
        F.coalesce(F.sum("spin_count"), F.lit(0)).cast("bigint")
        .alias("spins_sum"),
        F.count_if(F.col("is_bonus")).alias("bonus_rows"))


_MILESTONE_OUT = "client_id long, ftd long, std long"
_MILESTONE_STATE = "players binary"
#: Players share this many states.  A checkpoint only fits the number it began with.
_MILESTONE_GROUPS = 1024
_NONE = np.iinfo(np.int64).max


def milestones_stream(rows: DataFrame) -> DataFrame:
    """Per player: first and second row times (equal on a tie), kept in the
    state store as the two smallest times seen, late rows included.

    A state holds the players of one group, so that a call works on thousands of
    players at once."""
    none = _NONE

    # Defined here so that it travels to the Python workers by value.
    def two_smallest(player: np.ndarray, time: np.ndarray) -> np.ndarray:
        """A row for each player: its id and two smallest times."""
        order = np.lexsort((time, player))
        player, time = player[order], time[order]
        first = np.flatnonzero(np.diff(player, prepend=player[0] - 1))
        last = np.append(first[1:], len(player)) - 1
        second = np.where(first < last, time[np.minimum(first + 1, len(time) - 1)], none)
        return np.column_stack([player[first], time[first], second])

    def update(key: tuple, pdfs: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        found = np.empty((0, 3), np.int64)
        if state.exists:
            found = np.frombuffer(state.get[0], np.int64).reshape(-1, 3)
        before = found
        for pdf in pdfs:
            if not len(pdf):
                continue
            known = found[found[:, 2] != none]
            found = two_smallest(
                np.concatenate([found[:, 0], known[:, 0], pdf[ENTITY].to_numpy(np.int64)]),
                np.concatenate([found[:, 1], known[:, 2], pdf["_us"].to_numpy(np.int64)]))
        state.update((found.tobytes(),))
        # Both are in order of players, and no player ever leaves.
        old = np.full_like(found, none)
        old[np.searchsorted(found[:, 0], before[:, 0])] = before
        changed = found[(found != old).any(axis=1)]
        yield pd.DataFrame({ENTITY: changed[:, 0], "ftd": changed[:, 1], "std": changed[:, 2]})

    prepared = rows.select(
        F.pmod(F.xxhash64(ENTITY), F.lit(_MILESTONE_GROUPS)).alias("group"),
        ENTITY, F.unix_micros(HOUR).alias("_us")) \
        .where(F.col("_us").isNotNull() & F.col(ENTITY).isNotNull())
    found = prepared.groupBy("group") \
        .applyInPandasWithState(update, _MILESTONE_OUT, _MILESTONE_STATE, "update",
                                GroupStateTimeout.NoTimeout)
    return found.select(ENTITY, F.timestamp_micros("ftd").alias("ftd"),
                        F.when(F.col("std") != none, F.timestamp_micros("std")).alias("std"))


def run_upserting(stream: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` in update mode; each micro-batch's changed rows are
    upserted into the table at ``table_path``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table_path)

    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def file_stream(spark: SparkSession, path: str, schema,
                files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in a folder, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))
