"""Person/address joins: hand-made lines and agreement with the expected-result SQL."""

from __future__ import annotations

import pytest

from cohortkit.operators.joins import equi_join, mixed_join, route_by_arity
from cohortkit.operators.parsing import addresses, persons
from cohortkit.plans import people as P
from tests.conftest import assert_matches_sql

PERSONS = ["1 Ann 100", "2 Bo 100", "3 Cy 200", "4 Di 999", "5 Ed 0100", "6 Fay 200 extra", "7 Gus 20", "20 Ivy"]
ADDRESSES = ["100 Oslo", "100 Bergen", "200 Lima", "300 Pune"]


def lines(spark, texts, file="f"):
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")


def test_two_input_join(spark):
    got = sorted(map(tuple, equi_join(persons(lines(spark, PERSONS)), addresses(lines(spark, ADDRESSES))).collect()))
    assert got == [("100", "1", "Ann", "Bergen"), ("100", "1", "Ann", "Oslo"), ("100", "2", "Bo", "Bergen"),
                   ("100", "2", "Bo", "Oslo"), ("200", "3", "Cy", "Lima")]


def test_mixed_join(spark):
    mixed = lines(spark, PERSONS + ADDRESSES)
    got = sorted(map(tuple, mixed_join(mixed).collect()))
    assert got == sorted([("1", "Ann", "100", "Oslo"), ("1", "Ann", "100", "Bergen"), ("2", "Bo", "100", "Oslo"),
                          ("2", "Bo", "100", "Bergen"), ("3", "Cy", "200", "Lima"), ("6", "Fay", "200", "Lima"),
                          ("7", "Gus", "20", "Ivy")])


def test_route_and_trailing_spaces(spark):
    routed = {r.line_no: r for r in route_by_arity(lines(spark, ["12 Old Brafeford", "7 Ann  ", "x", ""])).collect()}
    assert routed[0].kind == "P" and routed[0].key == "Brafeford"
    assert routed[1].kind == "A" and routed[1].key == "7" and routed[1].f0 == "Ann" and routed[1].f1 is None
    assert set(routed) == {0, 1}
    addr = addresses(lines(spark, ["12 Old Brafeford"])).collect()[0]
    assert (addr.address_id, addr.address) == ("12", "Old")


def test_published_text_round_trip(spark, sf_small, out_dir):
    joined = P.person_address_join(spark, sf_small, out_dir)
    text = sorted(r.value for r in spark.read.text(f"{out_dir}/joined").collect())
    assert text == sorted(" ".join(r) for r in joined.collect())


def test_sorted_by_key_bytes(spark, sf_small):
    keys = [r.address_id for r in P.sort_join_by_key_text(spark, sf_small).collect()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


@pytest.mark.parametrize("name", [
    "person_address_join", "mixed_line_join", "join_input_check", "persons_per_address",
    "unmatched_persons", "ambiguous_address_keys", "duplicate_person_ids", "join_variant_diff",
    "place_population", "route_mixed_lines", "sort_join_by_key_text",
])
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches_sql(getattr(P, name)(spark, sf_small), getattr(P, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name", [n for n in dir(P) if n.endswith("_SQL") and "_CTES_" not in n])
def test_odd_tables_match_expected_sql(spark, odd_dir, name):
    job = getattr(P, name[: -len("_SQL")].lower())
    assert_matches_sql(job(spark, odd_dir), getattr(P, name), odd_dir)


def test_keys_one_error_apart(spark, sf_small):
    """Made-up keys; those of the persons are lost."""
    people = ["1 A 0123", "2 B 0123", "3 C 213", "4 D 12", "5 E ab", "6 F 999", "7 G é1", "8 H 123"]
    places = ["123 Oslo", "123 Oslo", "1234 Bergen", "aB Lima", "ba Pune", "e1 Rome", "1 Bonn", "1"]
    tables = {
        name: spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")
        for name, lines in (("person_lines", people), ("address_lines", places))
    }
    found = {r.address_id: (r.n_persons, r.candidates) for r in P.address_key_repair(spark, tables).collect()}
    assert found == {
        "0123": (2, ["123"]), "213": (1, ["123"]), "12": (1, ["1", "123"]), "ab": (1, ["aB", "ba"]),
        "999": (1, []), "é1": (1, ["1", "e1"]),
    }
    assert_matches_sql(P.address_key_repair(spark, sf_small), P.ADDRESS_KEY_REPAIR_SQL, sf_small)
