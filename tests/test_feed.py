"""Line classification of raw export text, on hand-written edge cases."""

from lapsekit.operators import feed

HEADER = feed.HEADER

# Made-up export lines for the test, one per rule.
CASES = [
    ("\ufeff" + HEADER, "skipped", None),
    (HEADER, "skipped", None),
    ("", "skipped", None),
    ("   ", "skipped", None),
    ("# exported by the nightly job", "skipped", None),
    ("2026-09-03;2026-09-07;11;3100000001;12.5;3;online;1001", "valid", None),
    (" 2026-09-03 ; ; ;3100000001; -7.2500 ; ; BY PHONE ; ", "valid", None),
    ("2026-09-03;2026-09-07;11;3100000001;12.5;3;online", "quarantined", "field_count"),
    ("2026-09-03;2026-09-07;11;3100000001;12.5;3;online;1001;x", "quarantined", "field_count"),
    ("03/09/2026;2026-09-07;11;3100000001;12.5;3;online;1001", "quarantined", "bad_date_order"),
    ("2026-02-30;2026-09-07;11;3100000001;12.5;3;online;1001", "quarantined", "bad_date_order"),
    (";2026-09-07;11;3100000001;12.5;3;online;1001", "quarantined", "bad_date_order"),
    ("2026-09-03;07/09/2026;11;3100000001;12.5;3;online;1001", "quarantined", "bad_date_invoice"),
    ("2026-09-03;2026-09-07;11;C3100000001;12.5;3;online;1001", "quarantined", "bad_client_id"),
    ("2026-09-03;2026-09-07;11;-3100000001;12.5;3;online;1001", "quarantined", "bad_client_id"),
    ("2026-09-03;2026-09-07;11;3100000001;12,5;3;online;1001", "quarantined", "bad_sales_net"),
    ("2026-09-03;2026-09-07;11;3100000001;12.50001;3;online;1001", "quarantined", "bad_sales_net"),
    ("2026-09-03;2026-09-07;11;3100000001;;3;online;1001", "quarantined", "bad_sales_net"),
    ("2026-09-03;2026-09-07;11;3100000001;12.5;2.5;online;1001", "quarantined", "bad_quantity"),
    ("2026-09-03;2026-09-07;99999999999999999999;3100000001;12.5;3;online;1001", "quarantined", "bad_product_id"),
]


def test_classification(spark):
    rows = [("f.csv", i + 1, text) for i, (text, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in feed.classify_lines(df).collect()}
    for i, (text, status, reason) in enumerate(CASES):
        r = got[i + 1]
        assert (r["status"], r["reason"]) == (status, reason), text
    spaced = got[7]
    assert spaced["date_invoice"] is None and spaced["product_id"] is None and spaced["quantity"] is None
    assert spaced["order_channel"] == "BY PHONE" and spaced["branch_id"] is None
    assert str(spaced["sales_net"]) == "-7.2500"
    counts = feed.file_counts(feed.classify_lines(df)).collect()[0]
    assert (counts["valid_lines"], counts["skipped_lines"], counts["quarantined_lines"]) == (2, 5, 13)
