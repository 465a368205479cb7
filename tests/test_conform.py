"""Constraint validation on made-up rows with nulls, long text, out-of-range numbers and repeated keys."""

from decimal import Decimal

from marketlens.sources.conform import conform_table


def test_conform_table_reasons(spark):
    rows = [("A", "ok", Decimal("1.5")), ("F", "ok", None), ("F", "ok", None), ("B", None, Decimal("2")), ("C", "x" * 30, Decimal("1")),
            ("D", "ok", Decimal("123456789")), ("E", "ok", Decimal("1")), ("E", "ok", Decimal("2")),
            ("E", "ok", Decimal("3"))]
    df = spark.createDataFrame(rows, "symbol string, name string, price decimal(20,4)")
    accepted, rejected = conform_table(df, not_null=["name"], max_length={"name": 10},
                                       decimal_range={"price": (12, 4)}, key=["symbol"], order=["price"])
    reasons = sorted((r["symbol"], r["reason"]) for r in rejected.collect())
    assert reasons == [("B", "null_name"), ("C", "too_long_name"), ("D", "out_of_range_price"),
                       ("E", "duplicate_key"), ("E", "duplicate_key"), ("F", "duplicate_key")]
    kept = sorted((r["symbol"], r["price"]) for r in accepted.collect())
    assert kept == [("A", Decimal("1.5")), ("E", Decimal("1")), ("F", None)]
    assert accepted.count() + rejected.count() == df.count()
