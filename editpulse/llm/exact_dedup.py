"""Exact deduplication that no group of copies can overload.

Copies are first combined inside each task, then in salted groups, then across
salts. The full text is a grouping key in each of these steps, so texts are
compared whole and a digest only names the group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mark_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if identical after lower-casing A to Z; a null text counts
    as empty. The row with the largest doc_id of a group stays. Rows that repeat
    a doc_id are all reported, and each repeat of the winner counts as kept. A
    null doc_id never wins against a number; a group of null ids keeps all.
    """
    texts = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower()).alias("body"))
    # The task's number as salt leaves one row per text and task to send.
    salted = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("body", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    groups = (
        salted.groupBy("body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), F.xxhash64("body").alias("check"), "keep_id", "group_size")
    )
    members = texts.select("doc_id", F.sha2("body", 256).alias("text_sha256"), F.xxhash64("body").alias("check"))
    return members.join(groups, ["text_sha256", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of equal texts, all columns kept.

    Rows are told apart by doc_id and text, so two texts under one doc_id both
    stay, and of fully repeated rows one stays.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.col("text_sha256"))
    winners = mark_copies(docs).where("kept").select(key.alias("winner_key")).distinct()
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower()), 256)
    # Packed into one column, so that no name in docs can clash with the key's.
    keyed = docs.select(F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias("winner_key"), F.struct("*").alias("row"))
    return keyed.join(winners, "winner_key", "left_semi").dropDuplicates(["winner_key"]).select("row.*")


def exact_dedup_query(spark, folder: str) -> DataFrame:
    return mark_copies(read_table(spark, folder, "documents"))


EXACT_DEDUP_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""
