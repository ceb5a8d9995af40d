"""Sharding by balanced label propagation.

Documents that share a link (here: equal texts) should lie in one shard, and all
shards must hold equally many documents. Documents start in hashed shards and take
the shard that holds most of their neighbours. Where that shard has no room for
all who want it, a plan made from counts says which groups go elsewhere.
"""

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import read_table, saved, with_positions


def _quota(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def propagate(rows: DataFrame, shards: int) -> DataFrame:
    """(link, n, wish) for the links of rows (row, link): number of rows and the shard they agree on.

    Each row has one link, so its neighbours are the rows of that link and one
    round of votes settles them. Votes are counted by shard: a link with very
    many rows costs as many votes as there are shards, not pairs.
    """
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    votes = rows.groupBy("link", start.alias("to")).agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("link").agg(
        F.sum("votes").alias("n"), F.max_by("to", F.struct("votes", F.xxhash64("link", "to"))).alias("wish")
    )


def balance(classes: list[tuple[int, int, int]], quota: list[int]) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of rows for each shard: (n, wish, first, end, shard, slot of the first row).

    classes counts the groups of n rows that want the same shard: (n, wish, groups).
    Rows are numbered in the order of n, wish and group. Large groups choose
    first: the shard they want, else the fullest that has room. A group is cut only
    if no shard has room for all of it, and then fills the emptiest shard.
    """
    room, ranges, waiting, first = list(quota), [], [], 0
    for n, wish, groups in sorted(classes):
        waiting.append((-n, wish, first, groups, n))
        first += n * groups
    heapq.heapify(waiting)

    def fill(shard: int, rows: int) -> None:
        ranges.append((n, wish, first, first + rows, shard, quota[shard] - room[shard]))
        room[shard] -= rows

    while waiting:
        left, wish, first, groups, n = heapq.heappop(waiting)
        left = -left  # rows of each group; fewer than n if the group was cut before
        for shard in sorted(range(len(quota)), key=lambda s: (s != wish, room[s])):
            whole = min(groups, room[shard] // left)
            if whole:
                fill(shard, whole * left)
                first, groups = first + whole * left, groups - whole
        if groups:
            shard = max(range(len(quota)), key=room.__getitem__)
            part = room[shard]
            fill(shard, part)
            heapq.heappush(waiting, (part - left, wish, first + part, 1, n))
            if groups > 1:
                heapq.heappush(waiting, (-left, wish, first + left, groups - 1, n))
    return ranges


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard for every row of docs.

    Law "rows": row counts of any two shards differ by one at most. slot numbers
    the rows of a shard from 0. size is the text's UTF-8 bytes plus 1; a null text
    counts as empty. Rows with equal texts are linked, empty texts too. A group
    larger than a shard fills one shard after another; other groups are cut only
    if no shard has room left for them. grown_shard is null, as this law moves
    rows when a shard is added.
    """
    body = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
            F.xxhash64(body).alias("link"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard_rows",
    )
    # Written first, so that Spark can split the join of a link that very many rows have.
    groups = saved(propagate(rows, shards), "shard_groups")
    # At most about sqrt(2 * shards * rows) classes, as their sizes differ.
    classes = [tuple(r) for r in groups.groupBy("n", "wish").count().collect()]
    quota = _quota(sum(n * count for n, _, count in classes), shards)
    plan = docs.sparkSession.createDataFrame(
        balance(classes, quota), "n long, wish int, first long, end long, shard int, first_slot long"
    )
    # In one global order the rows of a group stand together, so each range of the plan is a run of rows.
    ordered = with_positions(rows.join(groups, "link"), ["n", "wish", "link", "row"], "place")
    return (
        ordered.join(F.broadcast(plan), ["n", "wish"])
        .where("place >= first AND place < end")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place") - F.col("first")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def sharding_query(spark, folder: str) -> DataFrame:
    return assign_shards(read_table(spark, folder, "documents"))
