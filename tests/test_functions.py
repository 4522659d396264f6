"""Scalar expressions on hand-picked edge cases."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelstat import functions as fx


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


@pytest.mark.parametrize("value,expected", [
    ("1234", "tt0001234"), ("0001234", "tt0001234"), ("12345678", "tt12345678"), (None, None), ("", "tt0000000")])
def test_imdb_key(spark, value, expected):
    assert one(spark, fx.imdb_key("x"), value) == expected


@pytest.mark.parametrize("title,year", [
    ("Red Harbor (1995)", 1995), ("Red Harbor (1995) ", 1995), ("Untitled", None), ("A (19x5)", None),
    ("Two (1990) (2001)", 2001), (None, None)])
def test_title_year(spark, title, year):
    assert one(spark, fx.title_year("x"), title) == year


@pytest.mark.parametrize("title,key", [
    ("Voyage, The (1978)", "voyagethe"), ("Café Lantern", "caflantern"), ("Жизнь (2001)", ""),
    ("Red Harbor (1995) ", "redharbor1995"), ("Twin! (2001)", "twin"), (None, None), ("A (1995)\n", "a1995")])
def test_title_key(spark, title, key):
    assert one(spark, fx.title_key("x"), title) == key


@pytest.mark.parametrize("text,value", [
    ("$2,345,678,901", 2345678901), ("est. $ 1,000", 1000), ("$ 750", 750), ("no money", None),
    ("[1] $12 and $99", 12)])
def test_parse_usd(spark, text, value):
    assert one(spark, fx.parse_usd("x"), text) == value


@pytest.mark.parametrize("text,value", [("12", 12), ("3 [a]", 3), ("4a", None), ("x5", None), ("", None)])
def test_parse_rank(spark, text, value):
    assert one(spark, fx.parse_rank("x"), text) == value


@pytest.mark.parametrize("text,value", [("2016 [1]", 2016), ("c. 1999", 1999), ("12019", None), ("1899", None),
                                        ("(2001)", 2001)])
def test_parse_year(spark, text, value):
    assert one(spark, fx.parse_year("x"), text) == value


@pytest.mark.parametrize("text,value", [("Iron Island *", "Iron Island"), ("Border †", "Border"),
                                        ("A ‡ * ", "A"), ("Star* Trek", "Star* Trek")])
def test_strip_marks(spark, text, value):
    assert one(spark, fx.strip_marks("x"), text) == value


@pytest.mark.parametrize("text,value", [("  ", None), ("  a \t", "a"), ("", None), (None, None), ("b", "b")])
def test_blank_to_null(spark, text, value):
    assert one(spark, fx.blank_to_null("x"), text) == value


@pytest.mark.parametrize("text,value", [("1996", 1996), (" 42 ", 42), ("1h 32m", None), ("Drama", None),
                                        ("1.0", None), (None, None)])
def test_whole_int(spark, text, value):
    assert one(spark, fx.whole_int("x"), text) == value


@pytest.mark.parametrize("value,ok", [("tt0000001", True), ("tt123456789", True), ("tt123456", False),
                                      ("tt1234567\n", False), (None, False)])
def test_is_imdb_id(spark, value, ok):
    assert one(spark, fx.is_imdb_id("x"), value) is ok


@pytest.mark.parametrize("value,ok", [("Q42", True), ("Q", False), ("q42", False), ("Q42x", False)])
def test_is_entity_id(spark, value, ok):
    assert one(spark, fx.is_entity_id("x"), value) is ok


def test_entity_id(spark):
    assert one(spark, fx.entity_id("x"), "http://entity.example.org/entity/Q601") == "Q601"


@pytest.mark.parametrize("index", [0, 7, 1234])
def test_batch_file_name(spark, index):
    ids = ["tt0000001", "tt0000002"]
    df = spark.createDataFrame([(index, ids)], "i long, ids array<string>")
    name = df.select(fx.batch_file_name("i", "ids").alias("n")).first().n
    digest = hashlib.sha256("\n".join(ids).encode()).hexdigest()[:12]
    assert name == f"wikidata_{index:03d}_{digest}.json"
    assert df.select(fx.batch_request("ids").alias("r")).first().r == '"tt0000001" "tt0000002"'


def test_utc_year_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, fx.utc_year("x"), 946684800, "x long") == 2000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_safe_ratio_and_percent(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "a long, b long")
    rows = df.select(fx.safe_ratio(F.col("a"), F.col("b")).alias("r"), fx.percent(F.col("a"), F.col("b")).alias("p")).collect()
    assert rows[0].r is None and rows[0].p is None
    assert rows[1].p == 66.67


@pytest.mark.parametrize("line,fields", [
    ("1,,x", ["1", "", "x"]), ('2,"",y', ["2", "", "y"]), ('3,\\N,"a ""b"", c"', ["3", None, 'a "b", c']),
    ("4, sp ,z", ["4", " sp ", "z"]), ("5", ["5"]), ("", []), ("7,", ["7", ""]),
    (",2,3.5,999", ["", "2", "3.5", "999"]), (f'8,"{"long, " * 20000}",z', ["8", "long, " * 20000, "z"])],
    ids=range(9))
def test_csv_fields(spark, line, fields):
    assert one(spark, fx.csv_fields("x"), line) == fields
