"""Column functions on small hand-built rows, odd rows included."""

import datetime as dt

import pytest

from topicvote.functions import labels, text, time as tm


def _one(spark, expr, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


# Made-up post texts for the test, each aimed at one cleaning rule.
CLEAN_CASES = [
    ("Rates RISE https://x.example/a via @desk", ["rates", "rise", "desk"]),
    ("Aviation trivia", ["a", "tion", "tri"]),
    ("Up $1,500 in 2024", ["up", "dollar1500", "in"]),
    ("R&amp;D --&gt; #Labs", ["rd", "labs"]),
    ("It's 2-1, 3rd win", ["its", "3rd", "win"]),
    ("one\ntwo", ["onetwo"]),
    ("12\t34", ["1234"]),
    ("<b>bold</b> &lt;i&gt;", ["bold", "i"]),
    ("&amp;lt;", ["lt"]),
    ("Café", ["café"]),
    ("http://x.example 42", [""]),
    ("", [""]),
    (None, [""]),
    ("12\n 5 x", ["12", "x"]),
    ("  spaced   out  ", ["spaced", "out"]),
    ("东京 ２０２５ news", ["东京", "news"]),
]


@pytest.mark.parametrize("raw,tokens", CLEAN_CASES)
def test_clean_text(spark, raw, tokens):
    assert _one(spark, text.clean_text("t"), [raw]) == [tokens]


def test_tokenize_keeps_case(spark):
    assert _one(spark, text.tokenize("t"), ["It's 2-1, 3rd win"]) == [["Its", "3rd", "win"]]


def test_normalize_text(spark):
    got = _one(spark, text.normalize_text("t"), ["Aviation $5 at http://a.b/c?d and HTTP x", None])
    assert got == ["a tion dollar5 at  and  x", None]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("Via VIA $ http://q vvia",)], "t string")
    once = df.select(text.normalize_text("t").alias("t"))
    twice = once.select(text.normalize_text("t").alias("t"))
    assert once.collect() == twice.collect()


def test_strip_markup(spark):
    got = _one(spark, text.strip_markup("t"), ["<b>bold</b> &lt;i&gt;", "&amp;lt;", "a < b > c", "&AMP;", None])
    assert got == ["bold <i>", "&lt;", "a  c", "&AMP;", None]


def test_ascii_replace(spark):
    got = _one(spark, text.ascii_replace("t"), ["Café 😀\nok", None])
    assert got == ["Caf? ?\nok", None]


def test_bytes_literal_round_trip(spark):
    raw = ["plain", "it's", "both ' and \"", "tab\there\nnew\\slash", "bell\x07", None]
    got = _one(spark, text.bytes_literal("t"), raw)
    for original, literal in zip(raw, got):
        if original is None:
            assert literal is None
            continue
        assert literal.startswith("b") and literal[1] == literal[-1]
        assert eval(literal).decode("ascii") == original


def test_strip_bytes_prefix(spark):
    assert _one(spark, text.strip_bytes_prefix("t"), ["b'abc'", "b", "b\"x\\nAdd\""]) == \
        ["abc'", "", "x\\nAdd\""]


def test_scrub_social_text(spark):
    got = _one(spark, text.scrub_social_text("t"),
               ["RT @news_1: Price $1,500 #up &amp; it's http://t.co/x @bob done é"])
    assert got == [" Price  dollarsign 1500 up ; its  done "]


def test_parse_created_at(spark):
    values = ["Sun Mar 02 11:59:59 +0000 2025", "Mon Mar 03 10:00:00 +0100 2025",
              "Xyz Mar 03 10:00:00 -0500 2025", "2025-03-07T22:04:25Z", "", None, "not a date"]
    got = _one(spark, tm.parse_created_at("t"), values)
    assert got[:3] == [dt.datetime(2025, 3, 2, 11, 59, 59), dt.datetime(2025, 3, 3, 9, 0),
                       dt.datetime(2025, 3, 3, 15, 0)]
    assert got[3:] == [None, None, None, None]


def test_wall_clock_drops_offset(spark):
    got = _one(spark, tm.parse_wall_clock("t"), ["Mon Mar 03 10:00:00 +0100 2025"])
    assert got == [dt.datetime(2025, 3, 3, 10, 0)]


def test_time_bucket_boundaries(spark):
    begin = tm.utc("2025-03-02 00:00:00")
    values = ["Sun Mar 02 11:59:59 +0000 2025", "Sun Mar 02 12:00:00 +0000 2025",
              "Sat Mar 01 23:00:00 +0000 2025"]
    got = _one(spark, tm.batch_key(tm.parse_created_at("t"), begin), values)
    assert got == ["20250302_00", "20250302_12", "20250301_12"]


LABEL_CASES = [("0", 0, "ok"), (" 2", 2, "ok"), ("3.0", 3, "ok"), ("5.", 5, "ok"),
               ("9", None, "unknown_class"), ("2.5", None, "unknown_class"), ("-1", None, "unknown_class"),
               ("", None, "missing"), ("  ", None, "missing"), (None, None, "missing"),
               ("abc", None, "not_a_number"), ("1e3", None, "not_a_number")]


@pytest.mark.parametrize("raw,label_id,reason", LABEL_CASES)
def test_labels(spark, raw, label_id, reason):
    df = spark.createDataFrame([(raw,)], "t string")
    row = df.select(labels.label_id("t"), labels.label_reason("t")).first()
    assert (row[0], row[1]) == (label_id, reason)
