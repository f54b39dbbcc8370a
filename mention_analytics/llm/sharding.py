"""Assign documents to shards of near-equal bytes, keeping equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.config import shared_root
from mention_analytics.llm.packing import pack

#: Items packed for each shard; groups smaller than their share travel in bundles.
ITEMS_PER_SHARD = 400
#: Slices of a shard that are numbered side by side.
SLICES = 256
#: Bytes each document needs beside its text.
ROW_BYTES = 8


def assign_shards(docs: DataFrame, shards: int | None = 24, capacity: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    Groups of equal texts are indivisible and packed by best fit, largest first: into ``shards`` shards
    of equal bytes, or into as few shards of ``capacity`` bytes as that takes if ``shards`` is None.
    Only groups above 1/400 of a shard are packed alone; the rest are bundled by hash, so the list to
    pack, and to broadcast, depends on the number of shards, not of documents.  A group larger than a shard gets its own.
    ``slot`` numbers a shard's rows from 0.  Null texts form one group of rows with no text bytes and
    checksum 0; repeated rows are placed each; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.coalesce(F.sha2("text", 256), F.lit("")).alias("text_key")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    parts = max(1, ITEMS_PER_SHARD * (shards or -(-total // capacity)))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * parts >= total).select("text_key", F.col("text_key").alias("item")).collect()
    alone = docs.sparkSession.createDataFrame(large, "text_key string, item string")
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(parts)).cast("string")
    items = rows.join(F.broadcast(alone), "text_key", "left").withColumn("item", F.coalesce("item", bundle))
    sizes = items.groupBy("item").agg(F.sum("size").alias("bytes")).collect()
    placed = pack([tuple(r) for r in sizes], capacity, shards)
    plan = docs.sparkSession.createDataFrame(list(placed.items()), "item string, shard int")

    sliced = items.join(F.broadcast(plan), "item").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_key"))
    return sliced.withColumn("inside", inside).join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("inside") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
