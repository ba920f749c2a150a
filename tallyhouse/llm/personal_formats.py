"""PII formats: detection, validation, and conversion of values to and from mixed-radix digits."""

import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, first_match
from tallyhouse.llm.feistel import let


class PiiFormat(ABC):
    """A set of values that `to_number` maps one-to-one onto mixed-radix numbers.

    Formats of the same `kind` share a permutation. `pattern` is a Java regex that matches candidates, and
    `clue` is a much cheaper prefilter regex that any text containing a candidate must match. `run` matches
    spans in which value boundaries can only be determined by validation.
    """

    kind: str
    pattern: str
    clue: str = "[0-9]"
    run: str | None = None

    def cut_run(self, run: Column) -> Column:
        """Split a run into an ordered array of valid values and the surrounding text."""
        return F.array(run)

    def accepts(self, value: Column) -> Column:
        return F.when(value.rlike(f"^(?:{self.pattern})$"), self.is_valid(value))

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    @abstractmethod
    def to_number(self, value: Column) -> Column:
        """Encode `value` as an array of (`digit`, `radix`) structs, one per position."""

    @abstractmethod
    def render(self, value: Column, digits: Column) -> Column:
        """Decode `digits` into a valid value with the same formatting as `value`."""


def interleave(segments: Column, separators: Column) -> Column:
    """Reassemble a string from the segments returned by `split` and one separator per split point."""
    return F.array_join(
        F.zip_with(
            segments,
            separators,
            lambda segment, separator: F.concat_ws("", segment, separator),
        ),
        "",
    )


def _radix_digit(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _letter_alphabets(first: str, last: str) -> tuple[str, str]:
    lower = "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))
    return lower, lower.upper()


_ASCII = (string.digits, *_letter_alphabets("a", "z"))
_HEXADECIMAL = (string.digits, *_letter_alphabets("a", "f"))
_EUROPEAN = (*_ASCII, *_letter_alphabets("à", "þ"), *_letter_alphabets("а", "џ"))


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """A format that substitutes each character within its alphabet and leaves all other characters in place.

    The prefix matching `head` and the suffix matching `tail` are preserved. `seal` recomputes a value's
    check digits, and a value is valid if that leaves it unchanged.
    """

    kind: str
    pattern: str
    head: str = ""
    tail: str = ""
    seal: Callable[[Column], Column] | None = None
    alphabets: Sequence[str] = _ASCII
    clue: str = PiiFormat.clue

    def is_valid(self, value: Column) -> Column:
        return self.seal(value) == value if self.seal else F.lit(True)

    def to_number(self, value: Column) -> Column:
        def encode_symbol(symbol: Column) -> Column:
            return let(
                self._alphabet_of(symbol),
                lambda alphabet: _radix_digit(
                    F.position(symbol, alphabet) - 1, F.length(alphabet)
                ),
            )

        return F.transform(
            _extract_matches(self._parts(value)[1], self._symbol), encode_symbol
        )

    def render(self, value: Column, digits: Column) -> Column:
        def decode_digit(symbol: Column, digit: Column) -> Column:
            return F.substring(self._alphabet_of(symbol), digit + 1, 1)

        prefix, body, suffix = self._parts(value)
        symbols = F.zip_with(_extract_matches(body, self._symbol), digits, decode_digit)
        rendered = F.concat(
            prefix, interleave(F.split(body, self._symbol), symbols), suffix
        )
        return let(rendered, self.seal) if self.seal else rendered

    @property
    def _symbol(self) -> str:
        return f"[{''.join(self.alphabets)}]"

    def _parts(self, value: Column) -> list[Column]:
        return [
            F.regexp_extract(value, f"^({self.head})(.*)({self.tail})$", group)
            for group in (1, 2, 3)
        ]

    def _alphabet_of(self, symbol: Column) -> Column:
        return first_match(
            (alphabet, F.lit(alphabet).contains(symbol)) for alphabet in self.alphabets
        )


class CardNumber(CharacterFormat):
    """A Luhn-valid payment card number. Numbers starting with 20 are treated as years or timestamps and skipped.

    In a long run of digit groups, one candidate in ten passes the check by chance and may overlap the real card.
    The first overlapping match is replaced as a card, and the remaining groups of the others individually.
    """

    _PATTERN = (
        r"(?!20)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    )
    _GROUP = CharacterFormat("card", r"\d{4}")
    # Five or more four-digit groups, excluding any that starts a date, an address or a card in another layout.
    run = r"\d{4}(?: \d{4}(?!\w|[-./]\d|:[\w:]|[\w.%+-]{0,60}@| \d{6} \d{4})){4,}+"

    def __init__(self):
        super().__init__(
            "card", self._PATTERN, head=r"2?\d", tail=r"\d", seal=_with_luhn_digit
        )

    def cut_run(self, run: Column) -> Column:
        """Split a run by marking each card's first group "!" and the rest "?". Only leftover groups keep the "?"."""

        def mark_groups(groups: Column) -> Column:
            def is_card_start(_: Column, index: Column) -> Column:
                return let(
                    F.concat_ws(
                        " ", *[F.get(groups, index + offset) for offset in range(4)]
                    ),
                    self.accepts,
                )

            def build_markers(start_flags: Column) -> Column:
                def get_marker(is_start: Column, index: Column) -> Column:
                    is_continuation = any_of(
                        F.get(start_flags, index - offset) for offset in (1, 2, 3)
                    )
                    return first_match([("!", is_start), ("?", is_continuation)], "")

                return F.transform(start_flags, get_marker)

            marked_groups = F.zip_with(
                let(F.transform(groups, is_card_start), build_markers),
                groups,
                lambda a, b: F.concat(a, b),
            )
            return F.array_join(marked_groups, " ")

        parts = _extract_matches(
            let(F.split(run, " "), mark_groups), r"!\d{4}(?: .\d{4}){3}|\?\d{4}|[^!?]+"
        )
        return F.transform(
            parts, lambda part: F.regexp_replace(part, r"!|(?<= )\?", "")
        )

    def accepts(self, value: Column) -> Column:
        return value.startswith("?") | super().accepts(value)

    def to_number(self, value: Column) -> Column:
        return F.when(value.startswith("?"), self._GROUP.to_number(value)).otherwise(
            super().to_number(value)
        )

    def render(self, value: Column, digits: Column) -> Column:
        group = F.array_join(digits.cast("array<string>"), "")
        return F.when(value.startswith("?"), group).otherwise(
            super().render(value, digits)
        )


def _with_luhn_digit(card: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    payload = F.left(card, F.length(card) - 1)
    terms = F.transform(
        F.reverse(_extract_matches(payload, r"\d")), apply_luhn_weight
    ).cast("array<int>")
    return F.concat(
        payload,
        F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), 10).cast(
            "string"
        ),
    )


def _with_iban_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _extract_matches(F.concat(account, country, F.lit("00")), r"\w"),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


class Ipv4Address(PiiFormat):
    """An IPv4 address. Each octet preserves its digit count, staying within 0-9, 10-99 or 100-255."""

    kind = "ip"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)

    def to_number(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            start, end = self._range_of(octet)
            return _radix_digit(octet.cast("int") - start, end - start)

        return F.transform(F.split(value, r"\."), encode_octet)

    def render(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            F.split(value, r"\."),
            digits,
            lambda octet, digit: self._range_of(octet)[0] + digit,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _range_of(octet: Column) -> tuple[Column, Column]:
        bounds = F.lit([0, 10, 100, 256])
        return bounds[F.length(octet) - 1], bounds[F.length(octet)]


class SocialSecurityNumber(PiiFormat):
    """A US Social Security number with area 001-899 (excluding 666), group 01-99 and serial 0001-9999."""

    kind = "ssn"
    pattern = r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"

    def to_number(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[index].cast("int") - 1 for index in range(3)
        )
        return F.array(
            _radix_digit(area - (area > 665).cast("int"), 898),
            _radix_digit(group, 99),
            _radix_digit(serial, 9999),
        )

    def render(self, value: Column, digits: Column) -> Column:
        area, group, serial = (digits[index] + 1 for index in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area > 665).cast("int"), group, serial
        )


class CalendarDate(PiiFormat):
    """A valid date from 1900 to 2099 in a given date format. The range contains 17 x 4297 days."""

    kind = "date"

    _FIRST_DAY = date(1900, 1, 1)
    _RADICES = (17, 4297)
    _FIELDS = {
        "yyyy": r"(?:19|20)\d\d",
        "MMMM": "(?:January|February|March|April|May|June|July|August|September|October|November|December)",
        "MMM": "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)",
        "MM": r"[01]\d",
        "M": r"1?\d",
        "dd": r"[0-3]\d",
        "d": r"[1-3]?\d",
        ".": r"\.",
    }

    def __init__(self, layout: str):
        self.layout = layout
        self.pattern = re.sub(
            r"y+|M+|d+|\.", lambda match: self._FIELDS[match[0]], layout
        )

    def is_valid(self, value: Column) -> Column:
        return F.try_to_date(value, self.layout).isNotNull()

    def to_number(self, value: Column) -> Column:
        high_radix, low_radix = self._RADICES
        day_offset = F.datediff(
            F.try_to_date(value, self.layout), F.lit(self._FIRST_DAY)
        )
        return F.array(
            _radix_digit(F.floor(day_offset / low_radix), high_radix),
            _radix_digit(day_offset % low_radix, low_radix),
        )

    def render(self, value: Column, digits: Column) -> Column:
        decoded_date = F.date_add(
            F.lit(self._FIRST_DAY), digits[0] * self._RADICES[1] + digits[1]
        )
        return F.date_format(decoded_date, self.layout)


_EMAIL_CHARS = r"\p{IsLatin}\p{IsCyrillic}\d"
_EMAIL = rf"[{_EMAIL_CHARS}][{_EMAIL_CHARS}._%+-]{{0,63}}+@(?:[{_EMAIL_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_LISTED_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OTHER_IBAN = r"....(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)"
_IBAN = rf"(?=[A-Z]{{2}}\d\d)(?:{_LISTED_IBAN}|{_OTHER_IBAN})"
_HEXTET = r"\p{XDigit}{1,4}"
_IPV6 = rf"(?=[23fF]\p{{XDigit}}{{3}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
_AMERICAN_PREFIX = r"(?:\+1[ .-]?|1[ .-])?"
_AMERICAN_PHONE = rf"{_AMERICAN_PREFIX}(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}|\+1(?:[ .-]?\d){{10}}"
_OTHER_PHONE = r"\+[2-9]\d?(?:[ .()-]{0,2}\d){7,13}"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?["']?"""

# Order matters: the first format that accepts a value is used, so 03/04/2020 is parsed as March 4.
FORMATS = (
    CharacterFormat("email", _EMAIL, tail=r"\.\w+", alphabets=_EUROPEAN, clue="@"),
    CardNumber(),
    CharacterFormat("iban", _IBAN, head="....", seal=_with_iban_digits),
    Ipv4Address(),
    CharacterFormat("ip", _IPV6, head=".", alphabets=_HEXADECIMAL),
    SocialSecurityNumber(),
    *map(
        CalendarDate,
        ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"],
    ),
    *map(
        CalendarDate,
        ["M/d/yyyy", "MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy"],
    ),
    CharacterFormat("phone", _AMERICAN_PHONE, head=_AMERICAN_PREFIX),
    CharacterFormat("phone", _OTHER_PHONE, head=r"\+\d\d?"),
    CharacterFormat("credential", r"AKIA[A-Z\d]{16}", head="AKIA", clue="AKIA"),
    CharacterFormat(
        "credential",
        rf"{_SECRET_LABEL}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}",
        head=_SECRET_LABEL,
    ),
)
