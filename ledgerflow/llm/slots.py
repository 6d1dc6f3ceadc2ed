"""Sharding by fixed virtual slots.

A hash puts every record into one of a few thousand slots.  The slot never
changes; a small versioned map says which shard holds each slot.  Rebalancing
edits that map, so only the rows of the slots that it moves travel.

Slots are weighed by their bytes.  An edit keeps a slot where it is while its
shard stays within the even share, and gives the remaining slots, largest first,
to the shard with the fewest bytes.  Everything runs as DataFrame operations;
the map is one row per slot, whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys hash like any other value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def weigh(records: DataFrame, size: str = "size", slot: str = "virtual_slot") -> DataFrame:
    """Rows and bytes of each slot that holds records."""
    return records.groupBy(slot).agg(F.count("*").alias("slot_rows"), F.sum(size).alias("slot_bytes"))


def edit_map(weights: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The next version of the slot map, one row per slot.

    ``current`` is the version in force; without one all slots are new.
    ``shards`` may be more or fewer than before.  Returns ``version``,
    ``virtual_slot``, ``shard``, ``slot_rows`` and ``slot_bytes``.
    """
    spark = weights.sparkSession
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    if current is None:
        every = every.withColumns({"version": F.lit(0), "shard": F.lit(-1)})
    else:
        held = F.when(F.col("shard") < shards, F.col("shard")).otherwise(-1)
        every = every.join(current.select("virtual_slot", "version", held.alias("shard")), "virtual_slot")
    every = every.join(weights, "virtual_slot", "left").fillna(0, ["slot_rows", "slot_bytes"])
    # Slots in the order in which they choose: large ones first.
    one = every.agg(
        F.max("version").alias("version"),
        F.array_sort(
            F.collect_list(F.struct(
                (-F.col("slot_bytes")).alias("order"), (-F.col("slot_rows")).alias("then"), "virtual_slot", "shard"))
        ).alias("queue"),
        (F.sum("slot_bytes") / shards).alias("share"),
    )
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda _: F.lit(0).cast("bigint"))
    nobody = F.array().cast("array<struct<order:bigint,then:bigint,virtual_slot:int,shard:int>>")

    def give(state: Column, slot: Column, shard: Column) -> Column:
        """Put ``slot`` on ``shard`` (-1: leave it in the queue)."""
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == shard, x - slot["order"]).otherwise(x)).alias("loads"),
            F.concat(state["out"], F.array(slot.withField("shard", shard))).alias("out"),
        )

    start = F.struct(loads.alias("loads"), nobody.alias("out"))

    def stay(state: Column, slot: Column) -> Column:
        room = F.get(state["loads"], slot["shard"]) - slot["order"] <= F.col("share")
        return give(state, slot, F.when((slot["shard"] >= 0) & room, slot["shard"]).otherwise(F.lit(-1)))

    def lightest(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return give(state, slot, least)

    kept = one.select("version", F.aggregate("queue", start, stay).alias("kept"))
    full = F.aggregate(
        F.filter("kept.out", lambda x: x["shard"] < 0),
        F.struct(F.col("kept.loads").alias("loads"), F.filter("kept.out", lambda x: x["shard"] >= 0).alias("out")),
        lightest,
    )
    return (
        kept.select((F.col("version") + 1).alias("version"), F.explode(full["out"]).alias("x"))
        .select("version", "x.virtual_slot", "x.shard", (-F.col("x.then")).alias("slot_rows"),
                (-F.col("x.order")).alias("slot_bytes"))
    )


def save_map(slot_map: DataFrame, folder: str) -> DataFrame:
    """Store a version of the map below ``folder`` and return it as stored."""
    slot_map.write.partitionBy("version").mode("append").parquet(folder)
    return latest_map(slot_map.sparkSession, folder)


def latest_map(spark: SparkSession, folder: str) -> DataFrame:
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest)


def place(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Places follow the virtual slots and ``order`` within them, so the numbering
    needs one window per virtual slot, never one per shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        records.withColumn("within", within)
        .join(F.broadcast(offsets), "virtual_slot")  # one row per virtual slot
        .withColumn("slot", F.col("offset") + F.col("within"))
        .drop("offset", "within")
    )
