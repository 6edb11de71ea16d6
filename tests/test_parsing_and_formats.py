"""Money, number and display rules on small hand-built rows, including malformed values."""

import pytest
from pyspark.sql import functions as F

from dealsight.functions import formats as FMT
from dealsight.functions import labels as LB
from dealsight.functions import parsing as P


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


FUNDING = [
    ("$2000M", 2e9), ("$1.5B", 1.5e9), ("$750K", 750000.0), ("$12", 12.0), ("1200", 1200.0), ("$5MM", 5e6),
    ("€10M", 1.1e7), ("CA$2M", 1.46e6), ("CN¥1B", 1.4e8),
    ("$B", None), ("$5m", None), ("ca$2M", None), ("£5M", None), ("5M", None), ("N/A", None), ("", None),
    ("$5M ", None), ("$1,200", None), ("$5M\n", None), (None, None),
]


@pytest.mark.parametrize("text,expected", FUNDING)
def test_funding_to_usd(spark, text, expected):
    got = _one_col(spark, [text], P.funding_to_usd)[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_revenue_only_understands_dollars(spark):
    got = _one_col(spark, ["$100M", "€10M", "CA$2M", "$750K", "1200"], P.revenue_to_usd)
    assert got[0] == pytest.approx(1e8) and got[1] is None and got[2] is None
    assert got[3] == pytest.approx(750000.0) and got[4] == pytest.approx(1200.0)


def test_lenient_numbers(spark):
    assert _one_col(spark, ["N/A", "12.5", "-12.5", "7", " 7", "1,200", "", None], P.rank_value) == \
        [None, 13, -13, 7, None, None, None, None]
    assert _one_col(spark, ["-9%", "12", "3.5%", "N/A", "%%5%", None], P.growth_value) == \
        [-9.0, 12.0, 3.5, None, 5.0, None]


def test_display_formats_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1234.5, 0.25, 12000), (2.675, 0.0, 0), (None, 12.34, None),
                                (-1234.5, -9.0, 7)], "r double, g double, e long")
    rows = df.select(FMT.money_display(F.col("r")), FMT.percent_display(F.col("g")),
                     FMT.count_display(F.col("e"))).collect()
    assert [tuple(r) for r in rows] == [("$1,234.50", "0.2%", "12,000"), ("$2.67", "N/A", "N/A"),
                                        ("N/A", "12.3%", "N/A"), ("$-1,234.50", "-9.0%", "7")]


def test_status_vocabulary(spark):
    got = _one_col(spark, ["New", "Reviewed", "Funded", "Rejected", "Not Viewed", "Decision Pending", "funded",
                           "Viewed"], LB.stored_status)
    assert got == ["Not Viewed", "Decision Pending", "Funded", "Rejected", "Not Viewed", "Decision Pending",
                   None, None]


def test_deck_object_key(spark):
    df = spark.createDataFrame([("Acme Co", "AI", "deck v1.2.pdf"), ("unknown", None, None),
                                ("Zoë", "Renewable Energy", "dir/.hidden"), ("", "unknown", "a.")],
                               "n string, i string, f string")
    at = F.lit("2025-01-02 03:04:05").cast("timestamp_ntz")
    got = [r[0] for r in df.select(LB.deck_object_key(F.col("n"), F.col("i"), F.col("f"), at)).collect()]
    assert got == ["pitchdecks/AI/Acme_Co_AI_deck_v1_2_20250102_030405.pdf",
                   "pitchdecks/None/pitch_deck_20250102_030405.pdf",
                   "pitchdecks/Renewable Energy/Zoë_Renewable_Energy__hidden_20250102_030405.pdf",
                   "pitchdecks/unknown/a_20250102_030405.pdf"]


def test_url_list(spark):
    got = _one_col(spark, ['["a","b"]', "https://x", "", None, '{"a": 1}', "[1, null]"], LB.url_list)
    assert got == [["a", "b"], ["https://x"], [], [], ['{"a": 1}'], ["1", "null"]]


def test_iso_time_drops_zero_microseconds(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05",), ("2025-01-02 03:04:05.000120",)], "t string")
    got = [r[0] for r in df.select(LB.iso_time(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["2025-01-02T03:04:05", "2025-01-02T03:04:05.000120"]
