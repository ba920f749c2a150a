"""Tests for WARC processing. The archives are synthetic, and some records are deliberately corrupted."""

import gzip
import json
import time
import zlib
from base64 import b32encode
from functools import partial
from hashlib import sha1
from uuid import UUID

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import cli
from tallyhouse.llm.__main__ import JOBS
from tallyhouse.llm.warc.derivatives import derive_records, parse_records
from tallyhouse.llm.warc.encodings import MAX_CONTENT_BYTES
from tallyhouse.llm.warc.files import read_warc, write_warc
from tallyhouse.llm.warc.pages import PAGE_TYPE, parse_html, read_page
from tests.helpers import index_by_key, get_executed_plan, collect_sorted_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;  menu</title><style>p{}</style>
<script>var end="</p>";</script></head><body><!-- <p>hidden</p> --><h1>Café</h1>
<p title="a > b">One <b>bold</b>word &amp; 1 < 2<br>next <A class=x HREF='/a?b=1&amp;c'>link</A></body>"""
EXPECTED_TEXT = "Café\nOne boldword & 1 < 2\nnext link"


def digest(content):
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def make_response_record(name, payload, http="Content-Type: text/html", **overrides):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Target-URI": f"http://example.com/é/{name}",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{header}\r\n".encode() + block


def parse_record(record):
    header, _, block = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["Content-Length"]) == ("WARC/1.1", str(len(block)))
    assert (
        fields["WARC-Block-Digest"] == digest(block)
        and UUID(fields["WARC-Record-ID"][1:-1]).version == 3
    )
    return fields, block.decode()


def make_records_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )


def test_derived_records_reference_source_response_and_preserve_fields_and_digests(
    spark,
):
    http = "content-type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n  Path=/"
    derived_df = derive_records(
        make_records_df(
            spark, [make_response_record("one", SAMPLE_HTML.encode(), http)]
        )
    )
    assert (
        "Exchange" not in get_executed_plan(derived_df)
        and get_executed_plan(derived_df).count("ArrowEvalPython") == 1
    )
    rows = index_by_key(derived_df, "warc_type")
    (text_fields, text), (meta_fields, meta) = (
        parse_record(rows[warc_type].record) for warc_type in ("conversion", "metadata")
    )
    for fields in (text_fields, meta_fields):
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<one>",
            "http://example.com/é/one",
        )
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert fields["WARC-Source-Payload-Digest"] == digest(SAMPLE_HTML.encode())
    meta = json.loads(meta)
    assert (text, meta["title"], meta["links"]) == (
        EXPECTED_TEXT,
        "Café menu",
        ["/a?b=1&c"],
    ) and "problem" not in meta
    assert (
        meta["conversion_id"]
        == text_fields["WARC-Record-ID"]
        != meta_fields["WARC-Record-ID"]
    )
    assert [field["value"] for field in meta["http_fields"]] == [
        "text/html",
        "a=1",
        "b=2; Path=/",
    ]
    assert (
        len(meta["warc_fields"]) == 7 and meta["http_status_line"] == "HTTP/1.1 200 OK"
    )


def test_derive_records_handles_encoded_edge_case_and_corrupt_payloads(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    cases = {
        "packed": (
            chunked,
            {"http": "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"},
            EXPECTED_TEXT,
            None,
        ),
        "latin": (
            b"caf\xe9\n\n\x80",
            {"http": "Content-Type: text/plain; charset=ISO-8859-1"},
            "café\n\n€",
            None,
        ),
        "meta": ("<meta charset=koi8-r>да".encode("koi8-r"), {}, "да", None),
        "bad-bytes": (b"<meta charset=hex>a\xffb", {}, "a�b", None),
        "empty": (
            b"",
            {"WARC_Target_URI": None, "WARC_Payload_Digest": None},
            "",
            None,
        ),
        "long": (b"<p>word" * 300_000, {}, "\n".join(["word"] * 300_000), None),
        "image": (
            b"\x89PNG\r\n\r\n\xff",
            {"http": "Content-Type: image/png"},
            None,
            "not text",
        ),
        "broken": (
            b"not gzip",
            {"http": "Content-Encoding: gzip"},
            None,
            "cannot be unpacked",
        ),
        "altered": (
            b"text",
            {"WARC_Payload_Digest": digest(b"other")},
            "text",
            "wrong digest",
        ),
        "cut": (b"text", {"Content_Length": 9999}, "text", "wrong length"),
        "unfinished": (
            compressed[:-3],
            {"http": "Content-Encoding: gzip"},
            EXPECTED_TEXT,
            "damaged payload",
        ),
        "shortened": (b"text", {"WARC_Truncated": "length"}, "text", "truncated"),
    }
    records = [
        make_response_record(name, payload, **options)
        for name, (payload, options, _, _) in cases.items()
    ]
    rows = index_by_key(
        derive_records(make_records_df(spark, records)), "refers_to", "warc_type"
    )
    for name, (payload, _, text, problem) in cases.items():
        metadata = rows[f"<{name}>", "metadata"]
        conversion = rows.get((f"<{name}>", "conversion"))
        assert (
            conversion and parse_record(conversion.record)[1],
            metadata.source_problem,
        ) == (text, problem), name
        assert metadata.source_payload_digest == digest(
            b"other" if name == "altered" else payload
        )


COMPRESSORS = [
    ("gzip", gzip.compress),
    (
        "gzip",
        lambda content: gzip.compress(content[:100]) + gzip.compress(content[100:]),
    ),
    ("gzip", zlib.compress),
    ("deflate", zlib.compress),
    ("deflate", partial(zlib.compress, wbits=-zlib.MAX_WBITS)),
    ("br", partial(pa.compress, codec="brotli", asbytes=True)),
    ("zstd", partial(pa.compress, codec="zstd", asbytes=True)),
    ("deflate, gzip", lambda content: gzip.compress(zlib.compress(content))),
    (
        "chunked",
        lambda content: b"%x;name=value\r\n%b\r\n0\r\n\r\n" % (len(content), content),
    ),
]


@pytest.mark.parametrize("encodings, pack", COMPRESSORS)
def test_encoded_payload_is_fully_decoded_or_flagged_as_damaged(encodings, pack):
    text = generate_text(0, 60_000)
    encoded = pack(text.encode())
    assert read_page(encoded, "text/plain", encodings) == {"text": text}
    assert read_page(b"", "text/plain", encodings) == {"text": ""}
    truncated_page = read_page(encoded[: len(encoded) // 2], "text/plain", encodings)
    assert (
        truncated_page["problem"] == "damaged payload"
        and truncated_page["text"]
        and text.startswith(truncated_page["text"])
    )


def test_already_dechunked_payload_is_unchanged():
    assert read_page(b"Add salt\nand stir", "text/plain", "chunked") == {
        "text": "Add salt\nand stir"
    }


@pytest.mark.parametrize("encodings, pack", COMPRESSORS[:-1])
def test_rejects_decompression_bomb(encodings, pack):
    assert read_page(pack(bytes(MAX_CONTENT_BYTES + 1)), "text/plain", encodings) == {
        "problem": "cannot be unpacked"
    }


def test_converts_only_responses_with_id_and_preserves_duplicates(spark):
    skipped_records = [
        None,
        b"",
        b"\xff junk",
        make_response_record("a", b"", WARC_Record_ID=None),
        make_response_record("b", b"", WARC_Type="request"),
    ]
    problems = [
        row.problem
        for row in parse_records(make_records_df(spark, skipped_records)).collect()
    ]
    assert problems == ["not a record"] * 3 + ["no id or type", None]
    rows = collect_sorted_tuples(
        derive_records(
            make_records_df(
                spark, skipped_records + [make_response_record("c", b"x")] * 2
            )
        )
    )
    assert len(rows) == 4 and len(set(rows)) == 2
    assert derive_records(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "name, pack", [("crawl.warc", bytes), ("crawl.warc.gz", gzip.compress)]
)
def test_read_warc_preserves_bytes_of_nested_and_truncated_records(
    spark, tmp_path, name, pack
):
    outer_record = make_response_record(
        "outer",
        b"\r\n\r\n".join(
            [
                make_response_record("inner", b"a"),
                make_response_record("inner", b"b"),
                b"",
            ]
        ),
    )
    records = [
        make_response_record("bytes", bytes(range(256))),
        make_response_record("cut", b"x", Content_Length=700),
        outer_record,
        outer_record,
    ]
    (tmp_path / name).write_bytes(
        b"".join(pack(record + b"\r\n\r\n") for record in records)
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_large_file_is_read_in_splits_and_derived_records_round_trip(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    records = [make_response_record(str(i), SAMPLE_HTML.encode()) for i in range(100)]
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join([*records, b""]))
    records_df = read_warc(session, str(tmp_path / "crawl.warc"))
    assert records_df.rdd.getNumPartitions() > 10
    assert [row.record for row in records_df.orderBy("record").collect()] == sorted(
        records
    )

    monkeypatch.setattr(cli, "build_session", lambda name: session)
    assert (
        cli.main(
            [
                "derive_archives",
                f"--crawl={tmp_path}/crawl.warc",
                f"--archives-dir={tmp_path}/out",
            ],
            JOBS,
        )
        == 0
    )
    for warc_type in ("metadata", "conversion"):
        derived_df = derive_records(records_df).filter(f"warc_type = '{warc_type}'")
        assert collect_sorted_tuples(
            read_warc(spark, f"{tmp_path}/out/warc_type={warc_type}")
        ) == collect_sorted_tuples(derived_df, "record")


@pytest.mark.parametrize("split_bytes", [1000, 5000])
def test_nested_records_stay_intact_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    def make_nested_record(name, inner_records):
        return make_response_record(
            name, b"\r\n\r\n".join([b"before", *inner_records, b"after"])
        )

    inner = make_response_record("inner", b"a" * 900)
    truncated = make_response_record("cut", b"x", Content_Length=2000)
    records = []
    for n in range(4):
        records += [
            make_nested_record(f"outer{n}", [inner] * n),
            make_response_record(str(n), b"y" * n),
            truncated,
        ]
        records.append(
            make_nested_record(
                f"nested{n}", [make_nested_record("middle", [inner, truncated])]
            )
        )
    for name, pack in [
        ("a.warc", bytes),
        ("b.warc", bytes),
        ("c.warc.gz", gzip.compress),
    ]:
        (tmp_path / name).write_bytes(pack(b"\r\n\r\n".join([*records, b""])))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = read_warc(session, str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", 3333)
    assert sorted(row.record for row in records_df.collect()) == sorted(records * 3)


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_response_record("bytes", bytes(range(256))),
        make_response_record("large", b"x" * (17 << 20)),
        make_response_record("empty", b""),
    ]
    write_warc(make_records_df(spark, [None, *records]).coalesce(1), f"{tmp_path}/out")
    (archive,) = (tmp_path / "out").glob("part-*")
    assert archive.name.endswith(".warc.gz")
    assert list(filter(None, iter_gzip_members(archive.read_bytes()))) == [
        record + b"\r\n\r\n" for record in records
    ]
    assert [
        row.record for row in read_warc(spark, f"{tmp_path}/out").collect()
    ] == records


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_empty_archive_round_trips(spark, tmp_path, compression):
    write_warc(make_records_df(spark, [None]), f"{tmp_path}/out", compression)
    assert read_warc(spark, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    "unit",
    [
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<",
        "<a href=" + " " * 50,
        "</title <title>",
    ],
)
def test_parses_unclosed_markup_in_linear_time(unit):
    start_time = time.process_time()
    parse_html(unit * 50_000)
    assert time.process_time() - start_time < 3


HTML_FRAGMENTS = [
    b"<",
    b"</",
    b">",
    b"a ",
    b"title",
    b"script",
    b"href=",
    b'"',
    b"<!--",
    b"&#",
    b"xd800;",
    b"9" * 5000,
    b"\n",
]
CHARSETS = [
    "",
    "utf-7",
    "utf-16",
    "idna",
    "punycode",
    "unicode_escape",
    "undefined",
    "rot13",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS) | st.binary(max_size=3)).map(b"".join),
    st.sampled_from(CHARSETS),
    st.sampled_from(["", "", "chunked", "gzip", "br"]),
)
def test_read_page_handles_arbitrary_payloads_without_raising(
    payload, charset, encodings
):
    (page,) = pa.array(
        [read_page(payload, f"text/html; charset={charset}", encodings)], PAGE_TYPE
    ).to_pylist()
    assert (page["text"] is None) != (page["problem"] is None)
