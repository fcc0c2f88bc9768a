"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before has kept and returns
documents with the same columns; the last adds the ids of the tokenizer's
pieces. ``run`` writes every stage as a table and reads it back, so a failure
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import language, mixing, ngram_join, pieces, repeats
from vitrine.llm.scratch import Scratch


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language and write it to ``lang``.

    A text without letters has none. Neither has one of which no language holds
    a third of the words: text that is mixed to that degree is noise.
    """
    found = language.identify(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 1 / 3)).select(
        *[F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles, and
    those without doc_id, which belong to no group."""
    copies = ngram_join.near_duplicate_classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 240 bytes, some 40 words, that also stand elsewhere."""
    return repeats.without_repeats(docs, length=240)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of the best segmentation, their number, the next two segmentations in
    ``others``, and whether the best reads back exactly."""
    model = pieces.Pieces.load(pieces.default_model())
    return pieces.encode(docs, model, n=3, read_back=True).withColumns({
        "n_pieces": F.size("pieces"), "exact": F.col("decoded").eqNullSafe(F.col("text"))}).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_by_source),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        if k:
            scratch.drop(STAGES[k - 1][0].replace(" ", "_"))
    return docs
