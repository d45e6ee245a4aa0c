"""What ships from each kind of bucket and why, worked out by hand on made-up stock."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfline.operators import restock

BUCKET = "division string, store bigint, display_size string, slot string"
# Groups by letter: what the division may ship of each, and its type.
GROUPS = {  # approved, in stock, type
    "A": (True, True, "cap"), "B": (False, True, "scarf"), "C": (False, True, "belt"),
    "D": (True, False, "scarf"), "E": (True, False, "belt"), "F": (True, True, "cap"), "G": (True, True, "cap"),
}


@pytest.fixture(scope="module")
def decide(spark):
    """Reasons, shipped groups and kinds per item, in visiting order, of one bucket of a store."""
    def run(stock: dict[str, str], held: bool = False, free: str = "9", initial: str | None = "A",
            most: int = 5, room: str = "20", is_open: bool = True) -> list[tuple]:
        place, numbers = ("d", 1, "Carded", "AY"), (Decimal(free), Decimal("1"))
        buckets = spark.createDataFrame([(*place, "AY", 1, *numbers, is_open)], (
            f"{BUCKET}, season string, rank int, free decimal(18,2), threshold decimal(18,2), is_open boolean"))
        items = spark.createDataFrame([(*place, "AY", 1, *numbers, g, Decimal(q)) for g, q in stock.items()], (
            f"{BUCKET}, season string, rank int, free decimal(18,2), threshold decimal(18,2), item_group string, case_qty decimal(18,2)"))
        eligibility = spark.createDataFrame([("d", g, a, s) for g, (a, s, _) in GROUPS.items()],
                                            "division string, item_group string, approved boolean, in_stock boolean")
        catalog = spark.createDataFrame([(f"{g}1-AY", g, t, "plain") for g, (_, _, t) in GROUPS.items()],
                                        "code string, item_group string, type string, style string")
        # Two groups of scarves can stand in; the one with most cases of a single code is S.  Belts have none.
        pool = spark.createDataFrame([("d", "Carded", "AY", "scarf", "plain", g, c, Decimal(n)) for g, c, n in (
            ("R", "R1-AY", "7"), ("R", "R2-AY", "7"), ("S", "S1-AY", "8"), ("S", "S2-AY", "1"))],
            "division string, display_size string, season string, type string, style string, item_group string, code string, cases decimal(18,2)")
        picks = spark.createDataFrame([("d", "Carded", "AY", initial)] if initial else [],
                                      "division string, display_size string, season string, item_group string")
        holds = spark.createDataFrame([("d", 1)] if held else [], "division string, store bigint")
        settings = spark.createDataFrame([("d", Decimal("2"), most)],
                                         "division string, case_qty_replenishment_threshold decimal(18,2), max_time_replenish int")
        rooms = spark.createDataFrame([("d", 1, Decimal(room))], "division string, store bigint, room decimal(18,2)")
        rows = restock.candidate_rows(buckets, items, eligibility, pool, picks, catalog, holds, settings)
        visited = restock.allocate(rows, rooms, settings).orderBy("seq").collect()
        return [(r.item_group, tuple(r.reasons), r.ship_group, r.kind) for r in visited]
    return run


def test_items_are_visited_from_the_emptiest_until_one_is_full(decide):
    assert decide({"G": "2.50", "F": "2.00", "E": "0.50", "D": "0.40", "C": "0.30", "B": "0.20", "A": "-1.00"}) == [
        ("A", ("restocked",), "A", "restock"),
        ("B", ("not_approved", "substituted"), "S", "substitute"),
        ("C", ("not_approved", "no_substitute"), None, None),
        ("D", ("out_of_stock", "substituted"), "S", "substitute"),
        ("E", ("out_of_stock", "no_substitute"), None, None),
        ("F", ("above_threshold",), None, None)]  # G comes after a full item


def test_a_store_on_hold_gets_nothing(decide):
    assert decide({"C": "0.10", "A": "0.20", "F": "0.30"}, held=True) == [
        ("C", ("not_approved", "no_substitute"), None, None), ("A", ("store_hold",), None, None)]
    assert decide({"B": "0.10", "A": "0.20"}, held=True) == [("B", ("store_hold",), None, None)]
    assert decide({}, held=True) == [(None, ("store_hold",), None, None)]


def test_buckets_with_one_item_or_none_and_full_ones(decide):
    assert decide({"A": "0.10"}) == [("A", ("single_item",), None, None)]
    assert decide({}, initial=None) == [(None, ("no_initial_item",), None, None)]
    assert decide({}, most=2) == [(None, ("initial_order",), "A", "initial")] * 2
    assert decide({}, is_open=False) == [(None, ("no_space",), None, None)]


def test_cases_stop_at_the_limits_of_bucket_and_store(decide):
    stock = {"A": "0.10", "F": "0.20", "G": "0.30"}
    shipped = lambda **limits: [ship for _, _, ship, _ in decide(stock, **limits)]
    assert shipped() == ["A", "F", "G"]
    assert shipped(most=2) == ["A", "F"]
    assert shipped(free="2.90") == ["A", "F"]  # 2.90 and 1.90 are above the threshold of 1, 0.90 isn't
    assert shipped(room="0.01") == ["A"]  # any room takes a whole case
    assert shipped(room="0") == []
