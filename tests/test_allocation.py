"""The window form of restock allocation equals a plain step-by-step loop."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from shelfline.operators import restock

NO_LIMIT = {"no_space", "single_item", "no_initial_item"}


def _random_rows(rng: random.Random):
    rows, rooms = [], []
    for store in range(1, 41):
        rooms.append(("d", store, Decimal(rng.choice(["0", "0.01", "1", "2.5", "4", "9"]))))
        for rank, display in enumerate(["Carded", "Long Hanging Top", "Long Hanging Dress"], start=1):
            free = Decimal(rng.randint(0, 600)) / 100
            threshold = Decimal(rng.choice(["0.5", "1", "2", "10"]))
            kind = rng.random()
            if kind < 0.15:
                rows.append(("d", store, display, "AY", "AY", rank, free, threshold, 1, None, None,
                             None, ["no_space"], False, False, Decimal(0)))
                continue
            for seq in range(1, rng.randint(2, 6)):
                ships = rng.random() < 0.6
                stop = (not ships) and rng.random() < 0.3
                reasons = ["restocked"] if ships else (["above_threshold"] if stop else ["out_of_stock", "no_substitute"])
                rows.append(("d", store, display, "AY", "AY", rank, free, threshold, seq, f"G{seq}",
                             f"G{seq}" if ships else None, "restock" if ships else None,
                             reasons, ships, stop, Decimal(seq)))
    return rows, rooms


def _loop(rows, rooms, max_per_bucket):
    room = {(d, s): r for d, s, r in rooms}
    visited = set()
    by_store = {}
    for r in rows:
        by_store.setdefault((r[0], r[1]), []).append(r)
    for key, store_rows in by_store.items():
        shipped_store = 0
        buckets = {}
        for r in sorted(store_rows, key=lambda r: (r[5], r[8])):
            buckets.setdefault((r[2], r[3]), []).append(r)
        for bucket_rows in buckets.values():
            if set(bucket_rows[0][12]) & NO_LIMIT:
                visited.update((r[1], r[2], r[3], r[8]) for r in bucket_rows)
                continue
            free, threshold = bucket_rows[0][6], bucket_rows[0][7]
            cap = max(min(max_per_bucket, math.floor(free - threshold) + 1), 0)
            shipped = 0
            for r in bucket_rows:
                if shipped >= cap or shipped_store >= room.get(key, 0):
                    break
                visited.add((r[1], r[2], r[3], r[8]))
                if r[13]:
                    shipped += 1
                    shipped_store += 1
                if r[14]:
                    break
    return visited


def test_window_allocation_equals_loop(spark):
    schema = ("division string, store bigint, display_size string, slot string, season string, "
              "rank int, free decimal(18,2), threshold decimal(18,2), seq int, item_group string, "
              "ship_group string, kind string, reasons array<string>, ships boolean, stop boolean, "
              "case_qty decimal(18,2)")
    for seed, max_per_bucket in ((1, 2), (2, 3), (3, 5)):
        rows, rooms = _random_rows(random.Random(seed))
        df = spark.createDataFrame(rows, schema)
        room = spark.createDataFrame(rooms, "division string, store bigint, room decimal(18,2)")
        settings = spark.createDataFrame([("d", max_per_bucket)], "division string, max_time_replenish int")
        got = {(r.store, r.display_size, r.slot, r.seq)
               for r in restock.allocate(df, room, settings).collect()}
        assert got == _loop(rows, rooms, max_per_bucket)
