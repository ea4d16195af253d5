"""Filter and histogram edge cases on listings built here."""

from __future__ import annotations

from staylens.operators import market

DDL = (
    "id long, room_type string, property_type string, neighbourhood_cleansed string, "
    "neighbourhood_group_cleansed string, host_is_superhost string, price_clean double, "
    "review_scores_rating double, accommodates long, availability_365 long, flag_invalid boolean"
)


def _m(spark):
    rows = [
        (1, "private room", "home", "A", "D1", "t", 100.0, 4.8, 2, 10, False),
        (2, "entire home/apt", "home", "B", "D2", "t", None, None, None, 10, None),
        (3, None, None, None, None, "f", 400.0, 4.9, 3, 10, False),
        (4, "shared room", "hut", "A", "D1", "t", 60.0, 4.6, 2, 10, True),
    ]
    return spark.createDataFrame(rows, DDL)


def test_valid_listings_let_null_flags_pass(spark):
    assert sorted(r["id"] for r in market.valid_listings(_m(spark)).collect()) == [1, 2, 3]


def test_selection_rules(spark):
    valid = market.valid_listings(_m(spark))
    everything = market.ListingSelection(room_types=[], host_type="all", price=None, rating=None, accommodates=None)
    assert market.listing_filter(valid, everything).count() == 3
    # a complete list adds no clause, so the null room type passes
    complete = market.ListingSelection(room_types=["private room", "entire home/apt"], host_type="all",
                                       price=None, rating=None, accommodates=None)
    assert market.listing_filter(valid, complete).count() == 3
    default = sorted(r["id"] for r in market.listing_filter(valid).collect())
    assert default == [1, 2]  # null price, rating and capacity pass the ranges


def test_facets_narrow_only_by_a_part_of_what_is_offered(spark):
    valid = _m(spark)
    chosen = lambda **lists: market.narrowing_facets(valid, market.ListingSelection(**{"room_types": [], **lists}))
    assert chosen() == set()
    assert chosen(regions=["D1"], room_types=["private room"]) == {"region", "room_type"}
    assert chosen(regions=["D1", "D2"], neighbourhoods=["A", "elsewhere"]) == set()
    assert market.narrowing_facets(valid.limit(0), market.ListingSelection()) == set()


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    rows = market.histogram(df, "v", 4).collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(1, 2), (2, 0), (3, 0), (4, 0)]


def test_histogram_counts_sum_to_input(spark):
    df = spark.createDataFrame([(float(x),) for x in range(101)], "v double")
    rows = market.histogram(df, "v", 7).collect()
    assert sum(r["n"] for r in rows) == 101 and rows[-1]["n"] > 0
    assert rows[0]["bin_start"] == 0.0 and abs(rows[-1]["bin_end"] - 100.0) < 1e-9
