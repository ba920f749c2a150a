"""Strict parsing of JSON strings into columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def extract_json_fields(
    df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Replace a JSON column with the given top-level fields, which are null unless the string is a single object.

    `from_json` stops at the end of the first object and ignores trailing content. The string is therefore
    parsed as the first element of an array, and is valid only if a sentinel immediately follows it. The
    sentinel is the string's own hash, which the string cannot contain.
    """
    object_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "_end_mark")]
    )
    wrapper_schema = (
        StructType().add("_list", ArrayType(object_schema)).add("_broken", "string")
    )
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped_json = F.concat(
        F.lit('{"_list":['), json_col, F.lit(',{"_end_mark":"'), sentinel, F.lit('"}]}')
    )
    # Parse inside a generator so the JSON is parsed only once, however many downstream filters use its fields.
    parsed_df = df.select(
        "*",
        F.inline(
            F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    is_valid = (
        F.col("_broken").isNull()
        & (F.size("_list") == 2)
        & (F.get("_list", 1)["_end_mark"] == sentinel)
    )
    values = [
        F.when(is_valid, F.get("_list", 0)[name]).alias(name) for name in field_names
    ]
    return parsed_df.select(*[name for name in df.columns if name != json_col], *values)
