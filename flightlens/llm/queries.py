"""The corpus operators applied to the standard tables of a data folder.

Each function takes a session and the folder, works on the whole tables, and
returns digests of what its operator produced: sizes, checksums and decisions
per document, which are easy to compare between runs.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    chat, decontamination, embeddings, language, licenses, minhash, negatives, packing, repeated_passages, sharding,
    toxicity, vector_codes, wavelet)
from flightlens.llm.tables import WorkTables
from flightlens.sources.tables import read_table


#: File name of the tokenizer in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3


def tokenizer_definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text, of which one each is kept."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, with a digest of those items' ids."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document, with their labels and the best match as score."""
    found = licenses.license_blocks(read_table(spark, data_dir, "documents"))
    exact = F.filter("blocks", lambda x: x["exact"])
    names = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda x: x["label"]))), ",")
    starts = F.transform(exact, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda x: x["containment"])), F.lit(0.0)).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) formatted for training and read back for a digest."""
    formatted = chat.format_chats(chat.records_of_turns(conversations))
    whole = F.array_join(F.transform("segments", lambda x: x["text"]), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: chat.unescape(x["text"])), "")
    read = formatted.select("conv_id", whole.alias("formatted"), loss.alias("loss")).withColumn(
        "turns", chat.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents, each ended by id 1, packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_definition(), end_id=1)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def equal_byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=16).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from labels of three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, each ended by id 2, written as wavelet matrices and read back."""
    return wavelet.written_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition(), end_id=2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left when passages that stand earlier in the corpus go."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point nearly the same way, of which one each is kept."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    predicted = language.predict(documents, language.fit(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors, those summed over each label, and a digest of the codebooks."""
    found, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    found = WorkTables(spark, "compressed-vectors").keep("codes", found)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    totals = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return found.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector by id."""
    return negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)
