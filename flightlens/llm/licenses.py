"""Finding license notices by an exact set-similarity join.

Each template is a set of words with a containment threshold. A text block is
any run of as many words as the template has. Ordered by how rare they are in
all documents, at least one of a template's first words (as many as may be
missing, plus one) must stand in a block that reaches the threshold. Only those
words are joined with the documents; the length and place of each match bound
the blocks around it, and their containment is then computed in full.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import license_texts
from flightlens.llm.word_join import placed_words, rarity


class Template(NamedTuple):
    label: str
    text: str
    #: Share of the template's distinct words that a block must hold.
    containment: float = 0.8
    #: Whether the words must also stand in the template's order, without others between.
    exact: bool = False


PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)
#: Single lines by which texts name their terms.
LINES = (
    Template("gpl", "licensed under the GNU General Public License version"),
    Template("all-rights-reserved", "copyright all rights reserved", 1.0),
)
#: Whole licenses and notices, which may be changed in some words.
TEXTS = (
    Template("mit", license_texts.MIT),
    Template("isc", license_texts.ISC),
    Template("bsd", license_texts.BSD),
    Template("zlib", license_texts.ZLIB),
    Template("unlicense", license_texts.UNLICENSE),
    Template("apache-2", license_texts.APACHE_2_NOTICE),
    Template("gpl", license_texts.GPL_NOTICE),
    Template("mpl-2", license_texts.MPL_2_NOTICE),
)


def words_of(text: str) -> list[str]:
    """A template's words, parted as those of documents are."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def license_blocks(documents: DataFrame, templates: Sequence[Template] = PHRASES + LINES + TEXTS) -> DataFrame:
    """``doc_id, n_words, blocks`` for every document.

    ``blocks`` has ``label, exact, start, words, containment`` for every block
    that reaches its template's threshold; ``start`` counts words from 0. A null
    or empty text has no words and no blocks. Rows that repeat both id and text
    give one row; other columns are ignored.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(k, t.label, words_of(t.text), t.containment, t.exact)
                                   for k, t in enumerate(templates)],
                                  "template int, label string, phrase array<string>, threshold double, exact boolean")
    vocabulary = known.select("template", F.explode(F.array_distinct("phrase")).alias("word"))
    ordered = vocabulary.join(rarity(documents, vocabulary), "word").groupBy("template").agg(
        F.array_sort(F.collect_list(F.struct("frequency", "word"))).alias("ordered"))
    # the templates are a fixed list, so their words are few
    prefixes = F.broadcast(known.join(ordered, "template").withColumn(
        "least", F.ceil(F.col("threshold") * F.size("ordered")).cast("int")).select(
            "template", "label", "phrase", "exact", "least",
            F.explode(F.slice("ordered.word", F.lit(1), F.size("ordered") - F.col("least") + 1)).alias("prefix_word")))

    length = F.least(F.size("phrase"), F.size("words"))
    matched = placed_words(documents).join(
        prefixes, (F.col("word") == F.col("prefix_word")) & (F.size("words") >= F.col("least")), "left")
    matched = matched.where(F.col("template").isNotNull() | (F.col("word") == ""))
    first = F.greatest(F.col("position") - length + 1, F.lit(0))
    last = F.least("position", F.size("words") - length)

    def block(start):
        run = F.slice("words", start + 1, length)
        held = F.size(F.array_intersect(run, "phrase"))
        return F.struct("label", "exact", start.alias("start"), length.alias("words"),
                        (held / F.size(F.array_distinct("phrase"))).alias("containment"),
                        ((held >= F.col("least")) & (~F.col("exact") | (run == F.col("phrase")))).alias("found"))

    blocks = F.filter(F.transform(F.sequence(first, last), block), lambda x: x["found"])
    blocks = F.when(F.col("template").isNotNull(), F.transform(blocks, lambda x: x.dropFields("found")))
    return matched.select("doc_id", "text_key", F.when(F.col("word") == "", F.col("position")).alias("n_words"),
                          blocks.alias("blocks")).groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")).drop("text_key")
