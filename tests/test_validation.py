"""Boundaries of the typed purchase and chart loads; all rows are made up for the test."""

from decimal import Decimal

from starloom.operators import chart as chart_ops
from starloom.operators import purchases as purchase_ops
from starloom.schemas import RAW_CHART_DATA, RAW_USER_PURCHASE


def _purchase(invoice="5000001", stock="A1", detail="x", price="1.0000", country="UK"):
    return (invoice, stock, detail, 1, None, Decimal(price) if price is not None else None, 7, country, "f")


def test_purchase_rules_and_their_order(spark):
    rows = [
        _purchase(invoice="1234567890"),                       # 10 characters: fits
        _purchase(invoice="12345678901"),                      # 11: too long
        _purchase(invoice="ü" * 10),                           # 10 characters, 20 bytes: fits
        _purchase(stock="S" * 21),
        _purchase(detail="d" * 1000),                          # fits
        _purchase(detail="d" * 1001),
        _purchase(price="99999.9994"),                         # rounds to 99999.999: fits
        _purchase(price="99999.9995"),                         # rounds to 100000.000: overflow
        _purchase(price="-99999.9995"),
        _purchase(price=None),                                 # NULL fits
        _purchase(country="C" * 21),
        _purchase(invoice="12345678901", country="C" * 21),    # first broken rule wins
        _purchase(invoice=None, stock=None, detail=None, country=None),
    ]
    df = spark.createDataFrame(rows, RAW_USER_PURCHASE)
    reasons = [r.reason for r in purchase_ops.with_reject_reason(df).collect()]
    assert reasons == [
        None,
        "invoice_number_too_long",
        None,
        "stock_code_too_long",
        None,
        "detail_too_long",
        None,
        "unit_price_overflow",
        "unit_price_overflow",
        None,
        "country_too_long",
        "invoice_number_too_long",
        None,
    ]
    accepted = purchase_ops.accepted_purchases(df).collect()
    prices = [r.unit_price for r in accepted]
    assert Decimal("99999.999") in prices and None in prices
    assert len(accepted) + purchase_ops.purchase_rejects(df).count() == len(rows)


def test_price_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [_purchase(price="1.2345"), _purchase(price="-1.2345"), _purchase(price="0.0005")],
        RAW_USER_PURCHASE,
    )
    assert [r.unit_price for r in purchase_ops.accepted_purchases(df).collect()] == [
        Decimal("1.235"),
        Decimal("-1.235"),
        Decimal("0.001"),
    ]


def test_chart_rules(spark):
    def row(month="2021-01", artist="a", song="s"):
        return (month, 1, artist, song, Decimal("1.000000000"), 1, None, None, None, None, None)

    rows = [
        row(),
        row(month="2021-01-011"),          # 11 characters
        row(artist="a" * 100),             # fits
        row(artist="a" * 101),
        row(song="s" * 101),
        row(month=None, artist=None, song=None),
        row(month="2021-01-011", song="s" * 101),
    ]
    df = spark.createDataFrame(rows, RAW_CHART_DATA)
    failing = [r.failing_column for r in chart_ops.with_chart_check(df).collect()]
    assert failing == [None, "month", None, "artist", "song", None, "month"]
    assert chart_ops.accepted_chart_rows(df).count() == 3


def test_log_id_with_a_line_end_is_no_integer(spark):
    from starloom.operators.logs import valid_id

    # Made up: digits followed by a line feed, as an XML character reference gives them.
    df = spark.createDataFrame([("123\n",), ("-5",), ("7 ",), (None,)], "id string")
    assert [r[0] for r in df.select(valid_id(df.id)).collect()] == [None, -5, None, None]


def test_insert_time_ignores_the_process_time_zone(spark, monkeypatch):
    import datetime
    import time

    from starloom.plans.warehouse import stamp_insert_time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        moment = datetime.datetime(2023, 1, 1)
        stamped = stamp_insert_time(spark.range(1), moment).selectExpr("cast(insert_date as string) AS t").first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stamped == "2023-01-01 00:00:00"
