"""Spark expressions for parsing WARC records and HTTP messages, and for building records.

A record is a binary value that runs from its version line to the end of its block, excluding the blank
lines that separate it from the next record in a file.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def split_message(message: Column) -> Column:
    """Parse a message into a struct of `start_line`, ordered `fields` (`name`, `value`) and binary `body`.

    Folded header fields are unfolded, and bare line feeds are accepted. Without a blank line the body is empty.
    """
    header = F.substring_index(
        F.substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )
    header_length = F.octet_length(header)
    separator_length = F.when(
        F.substring(message, header_length + 2, 1) == F.lit(b"\r"), 3
    ).otherwise(2)
    unfolded_header = F.regexp_replace(F.make_valid_utf8(header), r"\r?\n[ \t]+", " ")

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(F.trim(name).alias("name"), F.trim(value).alias("value"))

    lines = F.split(F.replace(unfolded_header, F.lit("\r")), "\n")
    return F.struct(
        F.replace(
            F.substring_index(F.make_valid_utf8(header), "\n", 1), F.lit("\r")
        ).alias("start_line"),
        F.transform(
            F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
            parse_field,
        ).alias("fields"),
        F.substr(message, header_length + separator_length + 1).alias("body"),
    )


def get_field_value(fields: Column, name: str) -> Column:
    """Return the value of the first field matching `name` (case-insensitive), or null."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC format: "sha1:" followed by 32 Base32 characters."""
    hex_digest = F.sha1(content)
    chunks = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*chunks), *_BASE32_DIGITS))


def record_id(name: Column) -> Column:
    """Return a name-based UUID, so that record ids are stable across task retries and reruns."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_message(
    start_line: str, fields: Mapping[str, Column | str], body: Column
) -> Column:
    """A binary message with these fields and its Content-Length. Null fields are left out."""
    all_fields = {**fields, "Content-Length": F.octet_length(body).cast("string")}
    # Replace line breaks in values to prevent header injection.
    lines = [
        F.concat(F.lit(f"{name}: "), F.translate(F.lit(value), LINE_END, "  "))
        for name, value in all_fields.items()
    ]
    header = F.concat(
        F.concat_ws(LINE_END, F.lit(start_line), *lines), F.lit(BLANK_LINE)
    )
    return F.concat(header.cast("binary"), body.cast("binary"))
