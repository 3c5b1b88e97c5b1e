"""Parsing and validating the raw text of daily export files.

Input rows are ``(file_name, line_no, line)``, one per physical line. After
removing one leading byte-order mark, a line that equals the header, is empty
or only spaces, or starts with ``#`` is skipped. Any other line is a data line:
exactly eight ``;``-separated fields, each trimmed of spaces, in header order.

A data line is valid when

* ``date_order`` is a real calendar date written ``YYYY-MM-DD``;
* ``date_invoice`` is empty or such a date;
* ``client_id`` is digits; ``product_id``, ``branch_id`` and ``quantity`` are
  empty or an optional minus sign and digits; all fit 64 bits;
* ``sales_net`` is present: an optional minus sign, digits, and optionally
  ``.`` with one to four digits, fitting ``decimal(18,4)``.

Empty fields become null and ``order_channel`` keeps its trimmed text. Every
check is a column expression, so parsing is one narrow pass of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "date_order;date_invoice;product_id;client_id;sales_net;quantity;order_channel;branch_id"
FIELDS = HEADER.split(";")
BOM = "\ufeff"  # byte-order mark

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_RE = r"^-?[0-9]+$"
DIGITS_RE = r"^[0-9]+$"
MONEY_RE = r"^-?[0-9]+(\.[0-9]{1,4})?$"

LINE_COLUMNS = ("file_name", "line_no", "date_order", "date_invoice", "product_id", "client_id",
                "sales_net", "quantity", "order_channel", "branch_id")


def _field(i: int) -> Column:
    return F.trim(F.try_element_at(F.col("_fields"), F.lit(i + 1)))


def _date(text: Column) -> Column:
    """A real calendar date in ``YYYY-MM-DD``, else null."""
    return F.when(text.rlike(DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))


def _long(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` (valid, skipped, quarantined), ``reason`` and typed fields."""
    text = F.regexp_replace(F.col("line"), "^" + BOM, "")
    staged = lines.select("file_name", "line_no", "line", text.alias("_text")).withColumn(
        "_fields", F.split(F.col("_text"), ";", -1)
    )
    f = {name: _field(i) for i, name in enumerate(FIELDS)}
    empty = {name: f[name] == F.lit("") for name in FIELDS}
    typed = {
        "date_order": _date(f["date_order"]),
        "date_invoice": _date(f["date_invoice"]),
        "product_id": _long(f["product_id"], INT_RE),
        "client_id": _long(f["client_id"], DIGITS_RE),
        "sales_net": F.when(f["sales_net"].rlike(MONEY_RE), f["sales_net"].try_cast("decimal(18,4)")),
        "quantity": _long(f["quantity"], INT_RE),
        "branch_id": _long(f["branch_id"], INT_RE),
    }
    skipped = (
        (F.col("_text") == F.lit(HEADER))
        | F.col("_text").rlike("^ *$")
        | F.col("_text").startswith("#")
    )
    checks = [
        ("field_count", F.size("_fields") != 8),
        ("bad_date_order", typed["date_order"].isNull()),
        ("bad_date_invoice", ~empty["date_invoice"] & typed["date_invoice"].isNull()),
        ("bad_product_id", ~empty["product_id"] & typed["product_id"].isNull()),
        ("bad_client_id", typed["client_id"].isNull()),
        ("bad_sales_net", typed["sales_net"].isNull()),
        ("bad_quantity", ~empty["quantity"] & typed["quantity"].isNull()),
        ("bad_branch_id", ~empty["branch_id"] & typed["branch_id"].isNull()),
    ]
    # The first failing check names the reason; the field count comes first.
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    status = F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("quarantined")).otherwise(F.lit("valid"))
    return staged.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        typed["date_order"].alias("date_order"),
        typed["date_invoice"].alias("date_invoice"),
        typed["product_id"].alias("product_id"),
        typed["client_id"].alias("client_id"),
        typed["sales_net"].alias("sales_net"),
        typed["quantity"].alias("quantity"),
        F.when(~empty["order_channel"], f["order_channel"]).alias("order_channel"),
        typed["branch_id"].alias("branch_id"),
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "valid").select(*LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "quarantined").select("file_name", "line_no", "line", "reason")


def file_counts(classified: DataFrame) -> DataFrame:
    """Valid, skipped and quarantined lines per file."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.sum(F.when(s == "valid", 1).otherwise(0)).cast("long").alias("valid_lines"),
        F.sum(F.when(s == "skipped", 1).otherwise(0)).cast("long").alias("skipped_lines"),
        F.sum(F.when(s == "quarantined", 1).otherwise(0)).cast("long").alias("quarantined_lines"),
    )
