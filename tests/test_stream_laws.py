"""Laws for the streaming jobs whose rows depend on batch boundaries.

Summed over batches, per-batch results equal the same count over the whole
input; with the input in one batch, batch-local trips equal the global best
trips.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same, duckdb_over
from flightlens.plans import serving_jobs, stream_jobs


def _totals(df, keys, value):
    return sorted((tuple(r[k] for k in keys), r["total"]) for r in
                  df.groupBy(*keys).agg(F.sum(value).alias("total")).collect())


def test_status_counts_per_batch_sum_to_whole(spark, small_dir):
    per_batch = stream_jobs.stream_status_counts(spark, small_dir)
    whole = serving_jobs.status_counts(spark, small_dir)
    assert _totals(per_batch, ["status"], "n") == _totals(whole, ["status"], "n")


def test_word_counts_per_batch_sum_to_whole(spark, small_dir):
    per_batch = stream_jobs.stream_word_counts(spark, small_dir)
    whole = serving_jobs.word_counts(spark, small_dir)
    assert _totals(per_batch, ["word"], "n") == _totals(whole, ["word"], "n")


def test_airline_partials_sum_to_message_totals(spark, small_dir):
    saved = stream_jobs.stream_airline_delay_partials(spark, small_dir)
    assert saved.where("delay_count <= 0").count() == 0
    con = duckdb_over(small_dir)
    expected = con.execute(f"""
        SELECT airline_id, sum(arr_delay) AS delay_sum, count(*) AS delay_count
        FROM ({stream_jobs.VALID_MESSAGE_FLIGHTS_SQL}) f WHERE arr_delay IS NOT NULL GROUP BY airline_id""").fetchall()
    got = saved.groupBy("airline_id").agg(F.sum("delay_sum").alias("s"), F.sum("delay_count").alias("c")).collect()
    assert sorted((r["airline_id"] is None, r["airline_id"] or 0, round(r["s"], 6), r["c"]) for r in got) == \
        sorted((a is None, a or 0, round(s, 6), c) for a, s, c in expected)


def test_batch_local_trips_in_one_batch_equal_best_trips(spark, small_dir):
    assert_same(stream_jobs.batch_local_trips(spark, small_dir), duckdb_over(small_dir),
                stream_jobs.STREAM_BEST_TRIP_TABLE_SQL)
