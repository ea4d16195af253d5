"""Star schema tables from small rows."""

from staylens.operators.star import dim_listing


def test_attributes_that_no_listing_has_keep_their_types(spark):
    names = spark.createDataFrame([("Centre", 7)], "neighbourhood_name string, neighbourhood_id long")
    listings = "id long, price_clean double, neighbourhood_cleansed string"
    got = dim_listing(spark.createDataFrame([(1, 80.0, "Centre"), (2, None, None)], listings), names)
    types = dict(got.dtypes)
    assert (types["host_is_superhost"], types["host_id"], types["beds"]) == ("string", "bigint", "double")
    rows = {r.listing_key: (r.neighbourhood_id, r.has_price, r.host_is_superhost) for r in got.collect()}
    assert rows == {1: (7, True, None), 2: (None, False, None)}
