"""Candidate PII span generation, with format and context features for each span.

Every pattern runs in linear time and without recursion: matches start only at the beginning of a
run of the pattern's characters, and quantifiers are possessive or bounded.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from meterflow.functions.vectors import bind_once
from meterflow.llm.columns import prefix_scan

SPAN_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 40

# Keywords that typically precede each kind of PII, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|telefon|telephone|mobile|cell|fax|call|dial",
    "national_id": "ssn|social|security|taxpayer|national",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|auth|credentials?",
}
NON_PII_KEYWORDS = (
    "order|invoice|serial|tracking|isbn|sku|part|item|ref|reference|ticket|version|release|build"
    "|section|chapter|commit|checksum|hash|sha[0-9]*|md5|total|price|score|population"
)
_UNITS = "eur|usd|euros|dollars|km|kg|kwh|bytes|points|units|people"
_SECRET_KEY_PREFIXES = "AKIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-"


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _count_digits(value: Column) -> Column:
    return _count_matches(value, "[0-9]")


def luhn_sum(value: Column) -> Column:
    """Return the Luhn sum of the digits in ``value``, a multiple of 10 for a valid number."""
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    doubled = array(*map(lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0).cast("long"), lambda total, term: total + term)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    return _count_digits(value).between(16, 19) & (luhn_sum(value) % 10 == 0)


class CandidateGenerator(NamedTuple):
    """A regex rule for candidate spans. ``certain`` matches are accepted regardless of the model."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?| dot "
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_digits(value).between(8, 15),
    ),
    CandidateGenerator(
        "email", r"(?<![\pL\pN._%+'-])[\pL\pN._%+'-]++@[\pL\pN-]++(?:\.[\pL\pN-]++)++"
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:(?:{_AT}| @ )[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++"
        rf"| at [\w.-]++(?:(?:{_DOT})[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])(?=[a-f:]{0,39}[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b",
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])\+?(?:[0-9]{1,4}[ .-])?\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}\b",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+=*+"
    ),
)
# Every generator's match contains one of these, so texts without any are scanned only once.
_PREFILTER_PATTERN = r"[0-9@\[(]|(?i: dot )"


def _extract_matches(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Extract a generator's matches with their offsets and surrounding context.

    Both are derived from the gaps between matches, which avoids seeking in the text.
    """

    def build_structs(values: Column, gaps: Column, end_offsets: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(generator.kind).alias("kind"),
                (end_offsets[i] - length(value)).alias("start"),
                end_offsets[i].alias("end"),
                generator.certain(value).alias("certain"),
                lit(generator_index).alias("generator"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_end_offsets(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return bind_once(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end_offsets: build_structs(values, gaps, end_offsets),
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, generator.pattern))
        return bind_once(gaps, lambda gaps: with_end_offsets(values, gaps))

    return bind_once(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def _build_features(candidate: Column) -> Column:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def is_preceded_by(keywords: str) -> Column:
        """Check whether a keyword precedes the value, with at most two words in between."""
        return before.rlike(
            rf"(?i)(?<!\pL)(?:{keywords})(?!\pL)\PL*+(?:\pL++\PL*+){{0,2}}\z"
        )

    format_features = [
        length(value),
        *(
            _count_matches(value, chars)
            for chars in ("[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", "/")
        ),
        when(length(value) <= 40, luhn_sum(value) % 10 == 0).otherwise(False),
        value.rlike(r"^[+(0]"),
        value.contains("::"),
        value.rlike(r"^(?:(?:19|20)\d\d[./ -]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"),
        value.rlike(r"^\d{1,3}(?:[ .]\d{3})++$"),
        value.rlike(r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$"),
        value.rlike(f"^(?:{_SECRET_KEY_PREFIXES})"),
    ]
    context_features = [
        coalesce(
            *(
                when(candidate["kind"] == kind, is_preceded_by(CONTEXT_KEYWORDS[kind]))
                for kind in SPAN_KINDS
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\w/#$€]|\d[ .,)-]{1,2})\z"),
        after.rlike(r"^(?:[\w/]|[ .,:-]\d)"),
        after.rlike(rf"(?i)^ ?(?:[%€]|(?:{_UNITS})\b)"),
    ]
    generator_one_hot = [
        candidate["generator"] == i for i in range(len(CANDIDATE_GENERATORS))
    ]
    return array(
        *(
            feature.cast("double")
            for feature in (*generator_one_hot, *format_features, *context_features)
        )
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap.

    Each span is a struct of ``kind``, ``start``, ``end``, ``certain`` and ``features``.
    """
    matches = concat(
        *(_extract_matches(text, *entry) for entry in enumerate(CANDIDATE_GENERATORS))
    )
    return transform(
        when(text.rlike(_PREFILTER_PATTERN), matches).otherwise(array()),
        lambda candidate: struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            ),
            _build_features(candidate).alias("features"),
        ),
    )
