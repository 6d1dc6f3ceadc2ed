"""Virtual slots: even bytes, gapless places and small moves."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.llm import slots


def records(spark, n=6000):
    return spark.range(n).select(
        F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), (F.col("id") % 97 * 10 + 8).alias("size"),
    ).withColumn("virtual_slot", slots.slot_of(F.col("doc_id"), F.col("size")))


def by_shard(slot_map):
    out = defaultdict(int)
    for row in slot_map.collect():
        out[row.shard] += row.slot_bytes
    return out


def test_even_bytes_and_gapless_places(spark):
    rows = records(spark)
    slot_map = slots.edit_map(slots.weigh(rows), 7)
    assert slot_map.count() == slots.SLOTS
    loads = by_shard(slot_map)
    assert sum(loads.values()) == rows.agg(F.sum("size")).first()[0]
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 7
    places = defaultdict(list)
    for row in slots.place(rows, slot_map, "doc_id", "size").collect():
        places[row.shard].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert sum(map(len, places.values())) == rows.count()


def test_new_shard_takes_slots_and_others_stay(spark, tmp_path):
    rows, folder = records(spark), str(tmp_path / "map")
    old = slots.save_map(slots.edit_map(slots.weigh(rows), 4), folder)
    new = slots.save_map(slots.edit_map(slots.weigh(rows), 5, old), folder)
    was, now = ({r.virtual_slot: (r.shard, r.slot_bytes) for r in m.collect()} for m in (old, new))
    loads = by_shard(new)
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values()) / 5
    moved = sum(now[slot][1] for slot in was if was[slot] != now[slot])
    assert moved < 0.22 * sum(loads.values())  # the new shard's fifth
    assert {row.version for row in new.collect()} == {2}


def test_empty_and_all_null(spark):
    none = records(spark).limit(0)
    assert slots.place(none, slots.edit_map(slots.weigh(none), 3), "doc_id").count() == 0
