"""Sharding through fixed virtual slots and a versioned slot map.

Documents hash into a fixed number of slots. Only the slots, never single
documents, are assigned to shards, so the map stays small however many documents
there are. Rebalancing edits the map: shards that hold too many bytes hand over
slots, all other slots stay where they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellmart.operators.numbering import with_position
from wellmart.session import finished_runs, materialize

SLOTS = 4096

# Name of the table that holds one stored version of a map.
VERSION = "slots"

# Bytes counted for each record besides its text.
RECORD_BYTES = 16


def slot_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """One narrow row per document: id, bytes, checksum of the text and virtual slot."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes of every virtual slot, empty ones included."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def first_map(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the map: slots dealt to the shards in turn."""
    return records.sparkSession.range(slots).select(
        F.lit(1).alias("version"), F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, with near equal bytes in shards 0 to ``shards`` - 1.

    A shard keeps its largest slots as long as they fit into an equal share and
    hands over the rest; those go, largest first, to the shard that then holds
    least. The map has one row per slot, a fixed number, so it fits in one row.
    """
    share = weights.agg((F.sum("bytes") / shards).alias("share"))
    held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    placed = (slot_map.join(weights, "virtual_slot").crossJoin(F.broadcast(share))
              .withColumn("stays", (F.sum("bytes").over(held) <= F.col("share")) & (F.col("shard") < shards)))
    slot = F.struct("bytes", "virtual_slot", "shard", "stays")
    everything = placed.agg(F.max("version").alias("version"), F.sort_array(F.collect_list(slot), asc=False).alias("slots"))
    # Bytes that each shard holds already, and then the slots that move, placed one after another.
    loads = ("transform(sequence(0, {n} - 1), s -> aggregate(filter(slots, x -> x.stays AND x.shard = s), 0L, (a, x) -> a + x.bytes))"
             ).format(n=shards)
    moved = """aggregate(filter(slots, x -> NOT x.stays),
        named_struct('loads', loads, 'moved', cast(array() AS array<struct<virtual_slot: int, shard: int>>)),
        (a, x) -> named_struct(
            'loads', transform(a.loads, (v, i) -> IF(i = array_position(a.loads, array_min(a.loads)) - 1, v + x.bytes, v)),
            'moved', array_append(a.moved, named_struct('virtual_slot', x.virtual_slot,
                                                        'shard', cast(array_position(a.loads, array_min(a.loads)) - 1 AS int)))),
        a -> a.moved)"""
    stay = "transform(filter(slots, x -> x.stays), x -> named_struct('virtual_slot', x.virtual_slot, 'shard', x.shard))"
    return (everything.withColumn("loads", F.expr(loads)).select("version", F.explode(F.concat(F.expr(moved), F.expr(stay))).alias("s"))
            .select((F.col("version") + 1).alias("version"), "s.virtual_slot", "s.shard"))


def read_slot_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """All stored versions of a slot map; None if the folder holds none."""
    runs = finished_runs(spark, folder, VERSION)
    return spark.read.parquet(*[os.path.join(run, VERSION) for run in runs]) if runs else None


def add_version(slot_map: DataFrame, folder: str) -> None:
    """Store a new version of a slot map beside the earlier ones, which stay as they are."""
    slot_map.write.parquet(os.path.join(folder, uuid.uuid4().hex, VERSION))


def shard_by_slots(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                   slots: int = SLOTS, map_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Assign every document to a shard; returns the documents and all versions of the map.

    Documents: doc_id, size, text_crc32, virtual_slot, shard and place, the
    document's position in its shard, gapless from 0. A null text has no bytes.
    Documents that share an id share a slot, and each has its own place. Other
    columns are ignored; an empty input gives no documents but a whole map.
    With ``map_folder``, the latest version stored there is edited and the new one added, so
    that only documents in slots that change hands move. Its number of slots must be ``slots``.
    """
    records = materialize(slot_records(docs, id_col, text_col, slots), "slot-records")
    versions = read_slot_map(docs.sparkSession, map_folder) if map_folder else None
    if versions is None:
        versions = first_map(records, shards, slots)
    last = versions.agg(F.max("version")).first()[0]
    current = materialize(rebalance(versions.where(F.col("version") == last), slot_bytes(records, slots), shards), "slot-map")
    if map_folder:
        add_version(current, map_folder)
    assigned = records.join(F.broadcast(current.select("virtual_slot", "shard")), "virtual_slot")
    placed = materialize(with_position(assigned, ["shard", F.xxhash64("doc_id"), "text_crc32"], "position"), "sharded")
    # One row per shard.
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    out = placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("position") - F.col("start")).alias("place"))
    return out, versions.unionByName(current)
