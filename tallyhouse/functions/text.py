"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnLike

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would leave tabs and line breaks."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")
