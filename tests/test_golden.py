"""One record per place from made-up listings."""

import datetime as dt

from kegline.operators import golden
from kegline.tables import RECORD_SCHEMA


def listing(rid, name, zip_code, day=None, **fields):
    row = dict.fromkeys(RECORD_SCHEMA.fieldNames())
    row |= {"snapshot": "20250101000000", "landed_at": dt.datetime(2025, 1, 1), "id": rid, "name": name, "postal_code": zip_code,
            "updated_at": day and dt.datetime(2024, 1, day)}
    return tuple((row | fields).values())


def places_of(spark, *rows):
    types = spark.createDataFrame([("micro",), ("closed",)], "type_code string")
    listings = golden.usable_listings(spark.createDataFrame(rows, RECORD_SCHEMA), types).cache()
    places = golden.golden_records(listings)
    members = {r.id: r.place_id for r in golden.place_members(listings, places).collect()}
    return {r.place_id: r for r in places.collect()}, members


def test_each_field_comes_from_the_newest_usable_value(spark):
    places, members = places_of(
        spark,
        listing("b", "Café  Ale", "12345-6789", 1, type="Micro ", phone="(555) 010-7788", city="Old Town", street="1 Main"),
        listing("a", "café ale", " 12345", 3, type="pub", phone="555", city="  ", street="2  Main"),
        listing("c", "CAFÉ ALE", "12345", None, type="closed", city="Never", website_url="http://x"))
    assert members == {"a": "a", "b": "a", "c": "a"}
    place = places["a"]
    assert (place.n_listings, place["name"], place.type, place.street, place.city, place.phone, place.website_url, place.state) == (
        3, "café ale", "micro", "2 Main", "Old Town", "+15550107788", "http://x", None)


def test_ties_go_to_the_smallest_id(spark):
    places, _ = places_of(spark, listing("b", "X", "12345", 1, city="B"), listing("a", "X", "12345", 1, city="A"),
                          listing("d", "Y", "12345", city="D"), listing("c", "Y", "12345", city="C"))
    assert {k: r.city for k, r in places.items()} == {"a": "A", "c": "C"}


def test_listings_without_name_or_postal_code_stay_alone(spark):
    places, members = places_of(spark, listing("a", "X", None), listing("b", "X", "1234"), listing("c", " ", "12345"),
                                listing("d", None, "12345"), listing("e", "X", "12345"))
    assert members == {i: i for i in "abcde"} and all(r.n_listings == 1 for r in places.values())
