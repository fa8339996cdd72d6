"""Parsing of delivered lines, including the odd ones."""

from biaslab.sources import lines as L

RATING_LINES = [
    # made-up delivered lines for the test, one per defect kind
    ("f1", 1, "﻿userId::movieId::rating::timestamp"),
    ("f1", 2, " 12::0034::4.5::1230768000\r"),
    ("f1", 3, ""),
    ("f1", 4, "12::34::4"),
    ("f1", 5, "12::34::4,5::1230768000"),
    ("f1", 6, "12::34::NA::1230768000"),
    ("f1", 7, "12::34::3.7::1230768000"),
    ("f1", 8, "12::34::4::1230768000000"),
    ("f1", 9, "12::34::4::1.23e9"),
    ("f1", 10, "0::34::4::1230768000"),
    ("f1", 2, " 12::0034::4.5::1230768000\r"),
]


def test_rating_line_reasons(spark):
    df = spark.createDataFrame(RATING_LINES, "source_file string, line_no long, line string")
    got = {r["line_no"]: r for r in L.parse_rating_lines(df).collect()}
    assert len(got) == 10
    assert got[1]["reason"] == "bad_id"
    assert (got[2]["user_id"], got[2]["movie_id"], got[2]["rating"], got[2]["reason"]) == (12, 34, 4.5, None)
    assert got[3]["reason"] == "blank"
    assert got[4]["reason"] == "field_count"
    assert [got[i]["reason"] for i in (5, 6, 7)] == ["bad_rating"] * 3
    assert [got[i]["reason"] for i in (8, 9)] == ["bad_time"] * 2
    assert got[10]["reason"] == "bad_id"


def test_movie_line_reasons(spark):
    rows = [
        ("m", 1, "# comment"), ("m", 2, "5::A (1990)::Drama"), ("m", 3, "6::A::B (2001)::Drama"),
        ("m", 4, "x7::B (2000)::"), ("m", 5, "8::C (2000)::\r"), ("m", 6, "  "),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r["line_no"]: r for r in L.parse_movie_lines(df).collect()}
    assert got[1]["reason"] == "comment"
    assert (got[2]["movie_id"], got[2]["name"], got[2]["year"], got[2]["genres"]) == (5, "A", 1990, "Drama")
    assert got[3]["reason"] == "field_count"
    assert got[4]["reason"] == "bad_id"
    assert (got[5]["reason"], got[5]["genres"]) == (None, None)
    assert got[6]["reason"] == "blank"
