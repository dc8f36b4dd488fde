"""Milestones of a stream that is stopped and started again."""

from datetime import datetime, timedelta, timezone

from valuecast.streaming import jobs
from valuecast.streaming.upsert import read_table

START = datetime(2022, 1, 1, tzinfo=timezone.utc)


def test_milestones_survive_late_rows_and_a_restart(spark, tmp_path):
    # Made-up rows: late ones, ties and players with a single row.
    arrivals = [[(player, START + timedelta(hours=(player * 7 + k * 13) % 50)) for player in range(3000)
                 for k in range(player % (3 + part))] for part in range(3)]
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    schema = "client_id long, timestamp_hour timestamp"
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.run_upserting(
            jobs.milestones_stream(jobs.file_stream(spark, landing, schema)), table, checkpoint)
        query.awaitTermination()
    # Players share states, so that a batch does not call Python for each of them.
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1024
    times = {}
    for player, at in sum(arrivals, []):
        times.setdefault(player, []).append(at.replace(tzinfo=None))
    got = {r.client_id: (r.ftd, r.std) for r in read_table(spark, table, ["client_id"]).collect()}
    assert got == {player: tuple(sorted(at)[:2]) if len(at) > 1 else (at[0], None) for player, at in times.items()}
