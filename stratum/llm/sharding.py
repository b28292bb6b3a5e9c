"""Assign rows to shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns claiming their next free slot until the table is full, so each gets
an equal share, and adding or removing a shard moves few keys.  A row's key is hashed
to a slot; the broadcast table gives the slot's shard in constant time.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well over a hundred times the usual number of shards, so that shares differ by under one percent.
SLOTS = 65537
SHARDS = tuple(f"shard-{n:03d}" for n in range(256))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claimed it; ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("name at least one shard, and each only once")
    first = [zlib.crc32(f"first {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    table = [-1] * slots
    at, free = list(first), slots
    while free:
        for k in range(len(shards)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            table[at[k]] = k
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """All rows with two more columns, ``slot`` and ``shard`` (replacing columns of these names).

    Equal keys share a shard.  Rows with a null key have nothing to stay together for,
    so the other columns' values spread them.
    """
    spark: SparkSession = rows.sparkSession
    table = ",".join(shards[k] for k in lookup_table(shards, slots))
    if any("," in s for s in shards):
        raise ValueError("shard names must not contain commas")
    lookup = spark.range(1).select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "shard"))
    rows = rows.drop("slot", "shard")
    rest = [F.col(f"`{f.name}`").cast("string") for f in rows.schema.fields if f.dataType.typeName() != "binary"]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rest)).otherwise(F.xxhash64(key))
    return (rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
            .join(F.broadcast(lookup), "slot").select(*rows.columns, "slot", "shard"))


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write placed rows below ``path``, one folder per shard, in files of bounded size."""
    placed.write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the shard that it belongs to."""
    return place(spark.read.parquet(f"{source_dir}/documents.parquet"), "doc_id")
