"""Vendor files in their own layout become feed rows that the bar load accepts or quarantines."""

from datetime import datetime, timezone

from marketlens.sources.feed import ingest_history, quarantine_bars
from marketlens.sources.vendor import normalize_vendor, read_vendor_files


def test_vendor_csv_round_trip(spark, tmp_path):
    folder = tmp_path / "vendor"
    folder.mkdir()
    # made-up vendor file: one session twice (bare date and with an exchange offset), one placeholder row
    (folder / "ABC.XA.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n"
        "2026-03-02,10,11,9,10.5,10.4,1000\n"
        "2026-03-02 00:00:00+05:30,10,11,9,10.75,10.6,1200\n"
        "2026-03-03,NaN,NaN,NaN,NaN,NaN,0\n")
    listings = spark.createDataFrame([("ABC.XA",)], "symbol string")
    feed = normalize_vendor(read_vendor_files(spark, str(folder)), "bulk", "2026-03-04T00:00:00")
    assert [r["symbol"] for r in feed.collect()] == ["ABC.XA"] * 3
    as_of = datetime(2026, 3, 5, tzinfo=timezone.utc)
    bars = ingest_history(feed, listings, as_of).collect()
    assert len(bars) == 1 and float(bars[0]["close"]) == 10.75
    assert [r["reason"] for r in quarantine_bars(feed, listings, as_of).collect()] == ["missing_value"]
