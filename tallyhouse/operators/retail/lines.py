"""Normalize invoice lines and classify them by invoice and stock code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents
from tallyhouse.sources.schemas import INPUT_SCHEMAS

# Invoice lines have no primary key, so a line is identified by all of its columns.
LINE_COLUMNS = list(INPUT_SCHEMAS["invoice_lines"])

# Default coding scheme. Non-product codes represent postage, fees and vouchers.
PRODUCT_CODE_PATTERN = "[0-9]{5}[A-Z]*"
MANUAL_CODE = "M"
GOODS_LIKE_PREFIXES = ("GIFT", "DCGS")
CANCELLATION_PREFIX = "C"
ADJUSTMENT_PREFIX = "A"


def normalize_lines(raw_lines: DataFrame) -> DataFrame:
    """Uppercase stock codes, since the source data uses inconsistent casing for the same item."""
    return raw_lines.select(LINE_COLUMNS).withColumn(
        "stock_code", F.upper("stock_code")
    )


def is_product(pattern: str) -> Column:
    """Check whether the normalized (uppercase) stock code fully matches the regex."""
    return F.col("stock_code").rlike(rf"(?s)\A(?:{pattern})\z")


def is_sale() -> Column:
    """Check whether the invoice starts with a digit, using a range (":" follows "9") for predicate pushdown."""
    return (F.col("invoice") >= "0") & (F.col("invoice") < ":")


def is_cancellation() -> Column:
    return F.col("invoice").startswith(CANCELLATION_PREFIX)


def is_adjustment() -> Column:
    return F.col("invoice").startswith(ADJUSTMENT_PREFIX)


def is_paid() -> Column:
    return (F.col("quantity") > 0) & (F.col("price") > 0)


def line_cents() -> Column:
    return to_cents(F.col("quantity") * F.col("price"))


def filter_paid_product_lines(lines: DataFrame, product_pattern: str) -> DataFrame:
    return lines.filter(is_paid() & is_product(product_pattern))
