"""Plan shape (no Python per row, no cartesian joins, pushdown and pruning),
heavy hitters against exact counts, and the sinks' idempotence."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from flightlens.operators import heavy_hitters, metrics, warmups
from flightlens.plans import flight_metrics
from flightlens.sinks import topic
from flightlens.sinks.console import to_console
from flightlens.sinks.text_batches import csv_lines, save_text_batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = plan_text(flight_metrics.top_airports(spark, small_dir))
    assert "ReadSchema: struct<origin:string,dest:string>" in plan


def test_top_k_does_not_sort_everything(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(flight_metrics.top_airports(spark, small_dir))


def test_heavy_hitters_stay_within_bound(spark):
    # made-up skewed keys: one key holds a third of the rows
    rng = random.Random(11)
    values = ["hot"] * 3000 + [f"k{rng.randint(0, 400)}" for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "airport string").repartition(6)
    tracked = 256
    estimates = heavy_hitters.heavy_hitters(df, "airport", k=1, tracked=tracked).collect()
    assert [r["airport"] for r in estimates] == ["hot"]
    assert abs(estimates[0]["count"] - 3000) <= 3.5 * len(values) / tracked


def test_approx_top_airports_exact_on_few_airports(spark, small_dir):
    from flightlens.sources.tables import ontime
    flights = ontime(spark, small_dir)
    approx = [(r["airport"], r["flights"]) for r in heavy_hitters.approx_top_airports(flights).collect()]
    exact = [(r["airport"], r["flights"]) for r in metrics.top_airports(flights).collect()]
    assert approx == exact


def test_text_batch_quotes_and_is_written_once(spark, scratch):
    counts = spark.createDataFrame([("", 2), ("A,B", 3), ('Q"T', 1), ("ORD", 5)], "airport string, flights long")
    root = os.path.join(scratch, "text")
    assert save_text_batch(spark, csv_lines(counts), root, 0)
    assert not save_text_batch(spark, csv_lines(counts.limit(1)), root, 0)
    folder = os.path.join(root, "batch_id=0")
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 1
    lines = sorted(r["value"] for r in spark.read.text(folder).collect())
    assert lines == ['"",2', '"A,B",3', '"Q""T",1', "ORD,5"]


def test_status_payload_is_a_json_pair(spark):
    counts = spark.createDataFrame([("F", 4933), (None, 2)], "status string, n long")
    assert sorted(r["v"] for r in counts.select(warmups.json_pair("status", "n").alias("v")).collect()) == \
        ['["F",4933]', "[null,2]"]


def test_word_counts_keep_empty_pieces(spark):
    # made-up text with leading, repeated and trailing spaces and a tab
    texts = spark.createDataFrame([(" a  b\tc ",), (None,), ("a",)], "text string")
    got = sorted((r["word"], r["n"]) for r in warmups.word_counts(texts).collect())
    assert got == [("", 3), ("a", 2), ("b\tc", 1)]


def test_write_to_store_replaces_by_key(spark, scratch):
    from flightlens.sinks.console import write_to_store
    folder = os.path.join(scratch, "store")
    os.makedirs(folder)

    def factory():
        class FolderStore:
            """A made-up key-value store that keeps items in a folder, one file per key."""

            def put_many(self, items):
                for item in items:
                    with open(os.path.join(folder, f"{item['airport']}.txt"), "w", encoding="utf-8") as out:
                        out.write(str(item["flights"]))
        return FolderStore()

    df = spark.createDataFrame([("AAA", 1), ("BBB", 2), ("CCC", 3)], "airport string, flights long").repartition(2)
    write_to_store(df, factory, batch_size=2)
    write_to_store(df, factory, batch_size=2)
    assert sorted(os.listdir(folder)) == ["AAA.txt", "BBB.txt", "CCC.txt"]


def test_lines_are_spread_only_on_request(spark, small_dir):
    from flightlens.sources.tables import PARSE_TASKS, landed_lines
    assert "Exchange" not in plan_text(landed_lines(spark, small_dir))
    spark.conf.set(PARSE_TASKS, "5")
    try:
        assert landed_lines(spark, small_dir).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARSE_TASKS)


def test_ranking_is_printed(spark, capsys):
    to_console(spark.range(5), 2)
    assert "|0  |" in (printed := capsys.readouterr().out) and "|2  |" not in printed


def test_every_line_of_a_folder_is_published(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr(topic, "publish", lambda messages, *where: sent.append((messages.collect(), where)))
    for name, text in (("a.csv", b"one\r\n\ntwo\n"), ("b.csv", b"three"), ("c.txt", b"not a CSV file")):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(text)
    topic.publish_files(spark, scratch, "broker:9092", "flights", options={"kafka.security.protocol": "SSL"})
    (rows, where), = sent
    assert where == ("broker:9092", "flights", {"kafka.security.protocol": "SSL"})
    assert sorted(bytes(r["value"]) for r in rows) == [b"", b"one\r", b"three", b"two"]
    assert {r["key"] for r in rows} == {None}
