"""Derive linked metadata and plain-text records from crawl responses, similar to WAT and WET files.

Both record types reference their response in WARC-Refers-To and keep its URI, date and payload digest. The job
is map-only. Records are parsed, validated and serialized by Spark expressions; only payloads are sent to Python.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.columns import first_match
from tallyhouse.llm.executors import prepare_executors, slice_by_size
from tallyhouse.llm.warc.pages import PAGE_TYPE, read_page
from tallyhouse.llm.warc.records import (
    VERSION,
    get_field_value,
    build_message,
    record_id,
    sha1_digest,
    split_message,
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record` into `warc_type`, `record_id`, `fields`, `block` and `problem`.

    For invalid records, `problem` is "not a record" (null or non-WARC bytes), "no id or type", or "wrong length".
    """
    parsed = records.select(
        F.inline(F.array(split_message(F.col("record").cast("binary"))))
    )
    fields = F.col("fields")
    warc_type = F.lower(get_field_value(fields, "WARC-Type"))
    warc_id = get_field_value(fields, "WARC-Record-ID")
    declared_length = get_field_value(fields, "Content-Length").try_cast("long")
    error_conditions = {
        "not a record": ~F.coalesce("start_line", F.lit("")).rlike(r"^WARC/\d+\.\d+$"),
        "no id or type": warc_type.isNull() | warc_id.isNull(),
        "wrong length": ~declared_length.eqNullSafe(F.octet_length("body")),
    }
    output_cols = [
        warc_type.alias("warc_type"),
        warc_id.alias("record_id"),
        fields,
        F.col("body").alias("block"),
    ]
    return parsed.select(
        *output_cols, first_match(error_conditions.items()).alias("problem")
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Build a metadata record for each response, plus a conversion record if its payload is text.

    The output columns are `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_payload_digest`,
    `source_problem`, `block_digest` and the serialized `record`. The metadata is JSON with all WARC and HTTP
    fields of the response, its digests, title and links, and the id of its conversion record.

    A response with a length or digest mismatch, a corrupt payload or a WARC-Truncated field is converted on a
    best-effort basis and flagged. An empty payload produces empty text, and duplicate responses produce
    duplicate records. Other record types, and rows in which `parse_records` finds no record with an id, are
    skipped. Other columns are ignored.
    """
    pages = _with_pages(_parse_responses(records))
    with_ids = pages.withColumn(
        "conversion_id",
        F.when(F.col("page.text").isNotNull(), _derive_record_id("conversion")),
    )
    record_specs = [
        (
            F.lit("metadata"),
            _derive_record_id("metadata"),
            F.lit("application/json"),
            _build_metadata_json(),
        ),
        (
            F.lit("conversion"),
            F.col("conversion_id"),
            F.lit("text/plain; charset=utf-8"),
            F.col("page.text"),
        ),
    ]
    stacked = F.stack(
        F.lit(len(record_specs)), *[value for spec in record_specs for value in spec]
    )
    source_cols = ["refers_to", "target_uri", "source_payload_digest", "source_problem"]
    blocks = with_ids.select(
        stacked.alias("warc_type", "record_id", "content_type", "block"),
        "date",
        *source_cols,
    )
    with_digests = blocks.where(F.col("block").isNotNull()).withColumn(
        "block_digest", sha1_digest(F.col("block"))
    )
    fields = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": F.col("date"),
        "WARC-Source-Payload-Digest": F.col("source_payload_digest"),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("content_type"),
    }
    record = build_message(VERSION, fields, F.col("block")).alias("record")
    return with_digests.select(
        "warc_type", "record_id", *source_cols, "block_digest", record
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """Return responses with their parsed `http` message, digests (computed if not declared) and any error."""
    is_response = (F.col("warc_type") == "response") & F.col("record_id").isNotNull()
    responses = parse_records(records).where(
        is_response & ~F.col("problem").eqNullSafe("not a record")
    )
    with_http = responses.withColumn(
        "http", F.explode(F.array(split_message(F.col("block"))))
    )
    with_digests = with_http.withColumns(
        {
            "Block-Digest": sha1_digest(F.col("block")),
            "Payload-Digest": sha1_digest(F.col("http.body")),
        }
    )
    fields = F.col("fields")
    declared_digests = {
        name: get_field_value(fields, f"WARC-{name}")
        for name in ("Block-Digest", "Payload-Digest")
    }
    # Crawlers differ on whether the payload digest is computed before or after removing the transfer encoding.
    no_transfer_encoding = get_field_value(
        F.col("http.fields"), "Transfer-Encoding"
    ).isNull()

    def has_digest_mismatch(name: str) -> Column:
        return declared_digests[name].rlike("^sha1:[A-Z2-7]{32}$") & (
            declared_digests[name] != F.col(name)
        )

    mismatch = has_digest_mismatch(
        "Block-Digest"
    ) | no_transfer_encoding & has_digest_mismatch("Payload-Digest")
    error_conditions = {
        "truncated": get_field_value(fields, "WARC-Truncated").isNotNull(),
        "wrong digest": mismatch,
    }
    return with_digests.select(
        F.col("record_id").alias("refers_to"),
        get_field_value(fields, "WARC-Target-URI").alias("target_uri"),
        get_field_value(fields, "WARC-Date").alias("date"),
        F.coalesce(declared_digests["Block-Digest"], "Block-Digest").alias(
            "source_block_digest"
        ),
        F.coalesce(declared_digests["Payload-Digest"], "Payload-Digest").alias(
            "source_payload_digest"
        ),
        F.coalesce("problem", first_match(error_conditions.items())).alias(
            "source_problem"
        ),
        "fields",
        "http",
    )


def _with_pages(responses: DataFrame) -> DataFrame:
    prepare_executors(responses.sparkSession)

    @F.arrow_udf(from_arrow_type(PAGE_TYPE))
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for messages in batches:
            for sub_batch in slice_by_size(
                messages, pc.binary_length(messages.field("payload"))
            ):
                columns = (column.to_pylist() for column in sub_batch.flatten())
                yield pa.array(map(read_page, *columns), PAGE_TYPE)

    def concat_headers(*names: str) -> Column:
        return F.concat_ws(
            ",", *[get_field_value(F.col("http.fields"), name) for name in names]
        )

    is_http = F.col("http.start_line").startswith("HTTP/")
    message = F.struct(
        F.col("http.body").alias("payload"),
        F.when(is_http, concat_headers("Content-Type"))
        .otherwise("application/octet-stream")
        .alias("content_type"),
        concat_headers("Content-Encoding", "Transfer-Encoding").alias("encodings"),
    )
    pages = responses.withColumn("page", read_pages.asNondeterministic()(message))
    return pages.withColumn(
        "source_problem", F.coalesce("source_problem", "page.problem")
    )


def _derive_record_id(warc_type: str) -> Column:
    return record_id(F.concat(F.lit(f"{warc_type} of "), "refers_to"))


def _build_metadata_json() -> Column:
    json_fields = {
        "warc_fields": "fields",
        "http_status_line": "http.start_line",
        "http_fields": "http.fields",
        "block_digest": "source_block_digest",
        "payload_digest": "source_payload_digest",
        "title": "page.title",
        "links": "page.links",
        "conversion_id": "conversion_id",
        "problem": "source_problem",
    }
    return F.to_json(
        F.struct(*[F.col(column).alias(name) for name, column in json_fields.items()])
    )
