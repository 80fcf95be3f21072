from decimal import Decimal

from statline.functions.digest import sha256_decimal, sha256_hex
from statline.functions.labels import band_label, float_text
from statline.functions.parsing import decimal_text, int_text


def test_integer_rule(spark):
    values = ["", "x", " 7 ", "24.7", "1e2", "-3", "+5", "99999999999", None, "n/a", "12."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_text("v")).collect()]
    assert got == [None, None, 7, 24, None, -3, 5, None, None, None, 12]


def test_decimal_rule(spark):
    values = [" ", "-3.25", "12345.6", "1e2", "0.15", "-4.75", "72°", " 41 ", None, "9999.9", "-9999.95"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    assert got == [
        None, Decimal("-3.3"), None, Decimal("100.0"), Decimal("0.2"), Decimal("-4.8"), None, Decimal("41.0"),
        None, Decimal("9999.9"), None,
    ]


def test_digest(spark):
    df = spark.createDataFrame([("abc",), (None,), ("",)], "u string")
    rows = df.select(sha256_hex("u"), sha256_decimal("u")).collect()
    assert rows[0][1] == "186120221911430120723465656422293174343517603971631502312215618016255972420021173"
    assert rows[0][0] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_labels():
    assert float_text(40) == "40.0"
    assert band_label("SPREADHITS", 1966, 2021, max(-7.0, -0.0), min(-7.0, -0.0)) == "SPREADHITS19662021-0.0-7.0"
    assert band_label("TEMP", 1966, 2021, 70, 30) == "TEMP1966202170.030.0"
