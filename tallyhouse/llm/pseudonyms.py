"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each validated value is mapped by a keyed permutation of all valid values of its format: a card number stays
a card number with a valid check digit, and a date stays a date. Equal values get equal pseudonyms across documents
and layouts, without a lookup table. The transformation is a single Spark SQL expression and needs no shuffle.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.functions.columns import any_of, first_match
from tallyhouse.llm.feistel import let, permute
from tallyhouse.llm.personal_formats import FORMATS, PiiFormat, interleave

# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    kinds_as: str | None = None,
) -> DataFrame:
    """Replace the PII in each row's `text` with pseudonyms.

    `kinds_as` names an output column listing the PII kinds of the replaced values, in order. Values that fail
    validation, null texts and all other columns are unchanged. Anyone with the key can reverse the
    pseudonyms, as can anyone who can read the query plan, which contains a value derived from the key.
    """
    if not key:
        raise SettingsError("pseudonyms need a secret key")
    result = _pseudonymize_text(
        F.col("text"), sha256(key.encode()).hexdigest(), formats
    ).alias("outcome")
    row = F.col("row").withField("text", F.col("outcome.text"))
    if kinds_as:
        row = row.withField(kinds_as, F.col("outcome.kinds"))
    return (
        docs.select(F.struct("*").alias("row"), result)
        .select(row.alias("row"))
        .select("row.*")
    )


def _pseudonymize_text(text: Column, key: str, formats: Sequence[PiiFormat]) -> Column:
    """Return a struct of the pseudonymized `text` and the `kinds` of PII replaced."""
    patterns = [
        pattern for fmt in formats for pattern in (fmt.run, fmt.pattern) if pattern
    ]
    candidate_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(patterns)}){_RIGHT_BOUNDARY}"
    may_contain_pii = any_of(
        text.rlike(prefilter) for prefilter in sorted({fmt.clue for fmt in formats})
    )

    def pseudonymize_match(match: Column) -> Column:
        split_runs = [
            F.when(match.rlike(f"^(?:{fmt.run})$"), fmt.cut_run(match))
            for fmt in formats
            if fmt.run
        ]
        return F.transform(
            F.coalesce(*split_runs, F.array(match)),
            lambda value: _pseudonymize_value(value, key, formats),
        )

    def apply_replacements(replacements: Column) -> Column:
        replacement_texts = F.transform(
            replacements, lambda parts: F.array_join(parts["text"], "")
        )
        new_text = F.when(
            F.size(replacements) > 0,
            interleave(F.split(text, candidate_pattern), replacement_texts),
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"),
            F.filter(F.flatten(replacements)["kind"], F.isnotnull).alias("kinds"),
        )

    candidates = F.when(
        may_contain_pii, F.regexp_extract_all(text, F.lit(candidate_pattern), 0)
    ).otherwise(F.array())
    return let(F.transform(candidates, pseudonymize_match), apply_replacements)


def _pseudonymize_value(
    value: Column, key: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return a struct of a candidate's replacement `text` and its `kind`, which is null if no format accepts it."""
    format_checks = [fmt.accepts(value) for fmt in formats]

    def build_replacement(format_index: Column) -> Column:
        def select_by_format(choices: list) -> Column:
            return first_match(
                (choice, format_index == index) for index, choice in enumerate(choices)
            )

        def permute_digits(number: Column) -> Column:
            # Bind the radices once; extracting them for each digit would take time quadratic in the value's length.
            return let(
                number["radix"],
                lambda radices: permute(
                    number["digit"], radices, F.concat(F.lit(key), kind)
                ),
            )

        kind = select_by_format([fmt.kind for fmt in formats])
        mixed_radix_number = select_by_format([fmt.to_number(value) for fmt in formats])
        permuted_digits = let(mixed_radix_number, permute_digits)
        pseudonym = let(
            permuted_digits,
            lambda digits: select_by_format(
                [fmt.render(value, digits) for fmt in formats]
            ),
        )
        return F.struct(
            F.when(format_index.isNull(), value).otherwise(pseudonym).alias("text"),
            kind.alias("kind"),
        )

    return let(first_match(enumerate(format_checks)), build_replacement)
