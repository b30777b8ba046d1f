"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables, and returns a DataFrame that is stored before
the next stage reads it. All stages but the last return the documents' own
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.decontamination import contamination
from flightlens.llm.minhash import near_duplicates
from flightlens.llm.packing import pack, token_pieces
from flightlens.llm.queries import TOXIC_FROM, tokenizer_definition
from flightlens.llm.repeated_passages import remove_repeated_passages
from flightlens.llm.tables import WorkTables
from flightlens.llm.toxicity import fit, held_out, score
from flightlens.sources.tables import read_table


def _key() -> Column:
    """Tells rows apart by id and text, also where ids are null or shared."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't among the ``doc_id`` values of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(keys, key == F.col("_rejected"), "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; each row is judged by its own text."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return _without(docs, score(_keyed(docs), fit(docs, labels)).where(F.col("score") >= TOXIC_FROM), _key())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and all that have none.

    Rows that share a ``doc_id`` stay or go together, and those without one stay.
    """
    return _without(docs, near_duplicates(docs).where("not kept"), F.col("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand earlier in the corpus.

    Rows without a ``doc_id``, or with a shared one, stay as they are.
    """
    cut = remove_repeated_passages(docs, whole_characters=True).where("n_removed > 0").select(
        F.col("doc_id").alias("_cut_id"), F.col("kept").cast("string").alias("_kept"))
    text = F.when(F.col("_cut_id").isNotNull(), F.col("_kept")).otherwise(F.col("text"))
    joined = docs.join(cut, F.col("doc_id") == F.col("_cut_id"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_cut_id").isNotNull(), F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items; each row is judged by its own text."""
    return _without(docs, contamination(_keyed(docs), read_table(spark, sf_dir, "benchmark")).where("contaminated"), _key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces, with the training sequence and the place there of each."""
    return pack(token_pieces(docs, tokenizer_definition(), end_id=1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the whole ``documents`` table; returns the packed pieces."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(name, stage(spark, docs, sf_dir))
    return docs
