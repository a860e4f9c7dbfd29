"""Synthetic sentences with labelled PII, for training a span model when no real data is available.

Format placeholders: ``#`` is a digit, ``%`` a hex digit, ``?`` a lowercase letter, ``^`` an
uppercase letter or digit, ``*`` any letter or digit, and a trailing ``!`` the Luhn check digit.
"""

import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from meterflow.llm.span_candidates import luhn_sum

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Per kind: unambiguous formats, formats that are PII only after a keyword, and keyword prefixes.
_PII_FORMATS = {
    "email": (
        "????.##@?????.com|??é??@????.fr|??ü?.?ß@???.de|????? [at] ???? [dot] org"
        "|????(at)?????.net|???? at ????? dot com|????? @ ????.com",
        "",
        "email: |write to |contact us: ",
    ),
    "ip": (
        "1##.##.1##.#|2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%%|2a0#:%%%%::%",
        "",
        "client |IP address |login from ",
    ),
    "card": (
        "4##############!|5### #### #### ###!|37## ###### ####!|34############!|################"
        "|####-####-####-####|#### #### #### ####|4###.####.####.###!",
        "4###########!|###############",
        "card number |Visa: |paid by credit card ",
    ),
    "phone": (
        "+1 (###) ###-####|+4# ## #### ####|(###) ###-####|###-###-####|###.###.####|### ### ####"
        "|0# ## ## ## ##|0## #### ####|0### #######|004# ### #######|1-8##-###-####",
        "##########|###-####|### ### ###|#### ####",
        "call |Tel. |phone: |my mobile is ",
    ),
    "national_id": ("###-##-####", "### ## ####", "SSN |social security number "),
    "iban": (
        "DE## #### #### #### #### ##|GB##BANK##############|FR## #### #### #### #### #### ###",
        "",
        "IBAN: |transfer to |account ",
    ),
    "secret": (
        f"AKIA{'^' * 15}#|ghp_{'*' * 35}#|sk-{'*' * 31}#|xoxb-##########-{'*' * 24}",
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|{'^' * 40}|{'*' * 23}#|{'*' * 20}/{'*' * 18}#",
        "token = \"|api_key: |password=|Bearer |SECRET_KEY = '|the key is ",
    ),
}
# Negatives: unambiguous formats, formats that are non-PII after a keyword, and keyword prefixes.
_NON_PII_FORMATS = (
    "20##-0#-1#|1#.0#.20##|0#/1#/19##|19##-20##|20##-0#-1# 1#:3#:0#|1#:2#:3#|#|##|####|######|#.#"
    "|##.##|##.######|# ### ###|##.###.###|########|##########|############|978-#-###-#####-#"
    f"|3##.4##.#.##|## ## ##|{'#' * 24}|?????/????/20##/??????-????|??????_?????_????_v#_?????"
    f"|{'%' * 32}|{'%' * 40}|%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    f"################|####-####-####-####|###-###-####|###-##-####|0#########|{'%' * 64}"
    "|RR##############|###############",
    'order |invoice no. |serial number: |tracking |ISBN |part |commit |checksum = "|ticket ',
)
_NEUTRAL_PREFIXES = "||????, |???. |(|??: "
_SUFFIXES = ' ???? ??| ?????.|. ???|, ????|" ???|)||\n????| # ???'


def _build_example_cases() -> list[tuple[str, str, str]]:
    """Return (kind, format, prefix options) tuples. Non-PII cases have an empty kind."""
    cases = []
    for kind, (unambiguous, ambiguous, keyword_prefixes) in (
        *_PII_FORMATS.items(),
        ("", _NON_PII_FORMATS),
    ):
        cases += product(
            [kind], unambiguous.split("|"), (_NEUTRAL_PREFIXES, keyword_prefixes)
        )
        cases += product([kind], filter(None, ambiguous.split("|")), [keyword_prefixes])
    return cases


def _random_choice(options: Column, *salt: Column | str) -> Column:
    return options[pmod(xxhash64("id", *map(lit, salt)), size(options)).cast("int")]


def _fill_pattern(pattern: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = (
            when(
                char == placeholder,
                _random_choice(split(lit(alphabet), ""), salt, position),
            )
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return coalesce(*replacements, char)

    return concat_ws("", transform(split(pattern, ""), fill_placeholder))


def generate_labelled_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, with at most one span each."""
    cases = _build_example_cases()
    case_array = split(lit("\t".join("~".join(case) for case in cases)), "\t")
    case = split(case_array[(col("id") % len(cases)).cast("int")], "~")
    prefix = concat(lit("????? ??? "), _random_choice(split(case[2], r"\|"), "start"))
    parts = spark.range(seed << 32, (seed << 32) + count).select(
        case[0].alias("kind"),
        _fill_pattern(prefix, "before").alias("before"),
        _fill_pattern(case[1], "value").alias("value"),
        _fill_pattern(
            _random_choice(split(lit(_SUFFIXES), r"\|"), "end"), "after"
        ).alias("after"),
    )
    check_digit = pmod(-luhn_sum(translate("value", "!", "0")), 10).cast("string")
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat("before", replace("value", lit("!"), check_digit), "after").alias(
            "text"
        ),
        F.filter(array(span), lambda s: s["kind"] != "").alias("spans"),
    )
