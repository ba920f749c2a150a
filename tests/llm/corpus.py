"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 34",
    "two words",
    "  Edge  spaces,\ttabs\x0b\x0c and\r\nline ends \n",
    "it's we'll I'M 'quoted' <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "ÉCOLE école école İstanbul ΟΔΟΣ Straße",
    "no break   　wide \x85next \x1cfile \x00null",
    "漢字だけの文章😀👩‍👩‍👧",
    "x" * 5000,
    "again and again " * 3000,
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "shard",
    "item",
    "count",
    "pieces",
    "ids",
    "score",
    "found",
    "doomed",
    "text_key",
    "outcome",
]


def make_documents_df(spark, documents, lang="en"):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, "web", text and len(text) or 0)
            for doc_id, text in documents
        ],
    )


def make_edge_case_rows():
    """Return (doc_id, text) pairs covering edge-case texts, duplicate rows, an ID with two texts and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice over")] * 2,
        (50, "another"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(docs_df):
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_reference_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
