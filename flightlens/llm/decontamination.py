"""Finding passages of benchmark items in documents.

Each item is cut into windows of consecutive words. A window occurs in a
document only where its rarest word stands, so the documents' words are joined
with those words alone. The word's place in the window and the document's
length bound where the window can lie, and the words there are compared one by
one. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tables import WorkTables
from flightlens.llm.texts import alphanumeric_words
from flightlens.llm.word_join import broadcast_parts, placed_words, rarity

WINDOW_WORDS = 13


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, window``: every run of ``size`` words of an item, or all its words if it has fewer."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), alphanumeric_words("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.where(F.size("words") > 0).select("item_id", F.explode(
        F.transform(starts, lambda k: F.slice("words", k, F.lit(size)))).alias("window")).distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated`` for every document.

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``items`` lists the ids of the items whose windows occur, sorted as strings.
    A document is contaminated when it has hits and they make up at least
    ``least_share`` of its words. A null or empty text has no words. Items
    without words match nothing, and an item without an id counts for hits but
    is not listed. Rows that repeat both id and text give one row; other
    columns are ignored.
    """
    work = WorkTables(documents.sparkSession, "decontamination")
    windows = item_windows(benchmark)
    distinct = work.keep("windows", windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
                         .withColumn("window_id", F.monotonically_increasing_id()))
    placed = distinct.select("window_id", F.posexplode("window").alias("offset", "word"))
    rarest = placed.join(rarity(documents, placed), "word").groupBy("window_id").agg(
        F.min(F.struct("frequency", "word", "offset")).alias("rarest"))
    anchors = work.keep("anchors", distinct.drop("items").join(rarest, "window_id").select(
        "window_id", "window", F.col("rarest.word").alias("anchor"), F.col("rarest.offset").alias("offset")))

    rows = placed_words(documents)
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    found = None
    for part in broadcast_parts(anchors, F.octet_length(F.array_join("window", " ")) + 200, "anchor"):
        hits = rows.join(part, (F.col("word") == F.col("anchor")) & (start >= 0) & (
            start + length <= F.size("words")) & (F.slice("words", start + 1, length) == F.col("window")), "left")
        hits = hits.where(F.col("window_id").isNotNull() | (F.col("word") == "")).select(
            "doc_id", "text_key", "position", "window_id", start.alias("start"), (start + length).alias("end"))
        found = hits if found is None else found.union(hits)
    found = work.keep("found", found.groupBy("doc_id", "text_key").agg(
        F.max(F.when(F.col("window_id").isNull(), F.col("position"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("window_id").isNotNull(), F.struct("start", "end"))).alias("spans"),
        F.collect_set("window_id").alias("window_ids")))

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(F.array_sort("spans"), none, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("words"),
        F.greatest(span["end"], seen["end"]).alias("end")))["words"].cast("long")
    items = (found.select("doc_id", "text_key", F.explode("window_ids").alias("window_id"))
             .join(distinct.select("window_id", F.explode("items").alias("item_id")), "window_id")
             .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
             .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    result = found.join(items, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (
        F.col("text_key") == F.col("hit_key")), "left").withColumn("n_hit", covered)
    return result.select("doc_id", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words"))
                          ).alias("contaminated"))
