"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes what the stage before it kept and writes its result before the
next one starts, so a failed run loses one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from editpulse.llm import exact_dedup, mixing, piece_codec, quality_model, similarity_join
from editpulse.llm.tables import read_table, saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of similar texts."""
    return similarity_join.drop_similar(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source up to its target; a document taken twice has two rows."""
    return mixing.take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids by the model in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    return piece_codec.encode_texts(docs, model_file, ["doc_id", "lang", "source"]).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram similarity join", drop_near_copies),
    ("mixing sources", mix_to_weights),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
