"""PII candidate patterns and the labeling functions that vote on each candidate.

In Java's regex engine, all patterns run in linear time and their stack use does not grow with the
length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Gazetteers: common given names, street types, email domains, card issuers, calling codes,
# IBAN country codes, and the prefixes of well-known access keys.
GIVEN_NAMES = (
    "Ahmed|Aisha|Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Claire|Daniel|David|"
    "Elena|Elizabeth|Emily|Emma|Fatima|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|"
    "Julia|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mary|Michael|Mohamed|Nicolas|Olivia|Patricia|"
    "Paul|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sofia|Sophie|Stefan|Thomas|Wei|William"
)
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Road|Rd|Street|St"
MAIL_DOMAINS = "com|de|edu|es|eu|fr|gov|io|net|org|uk"
CARD_ISSUERS = "2[2-7]|3[47]|4|5[1-5]|6"
CALLING_CODES = "1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"
ACCOUNT_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[ops]_|sk[-_]|xox[bp]-"

# Context cues for credentials and person names, placeholder values, and context cues for
# numbers that are not PII.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|api[ _-]?key"
SALUTATIONS = (
    "Contact|Dear|Dr|Frau|Hello|Herr|Hi|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
)
PLACEHOLDERS = (
    r"changeme|placeholder|redacted|your[_-]|xxxx|\*\*\*\*|^[0\W]++$|^127\.0\.0\.1$"
)
NON_PII_NUMBER_CUES = (
    "article|build|commit|invoice|isbn|order|release|serial|sku|version"
)

DIGIT = "[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_valid_iban(value: Column) -> Column:
    """Check that the value has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class Proposer(NamedTuple):
    """A candidate pattern for one kind of PII, applied only to texts that match ``trigger``.

    ``is_valid`` validates the format, ``listed`` is the gazetteer regex and ``cues`` are context
    keywords. Valid matches of a ``certain`` proposer are treated as PII regardless of other votes.
    """

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column] | None
    listed: str | None
    cues: str
    certain: bool = False


MAIL_CUES = "contact|correo|courriel|e-?mail|mail|write"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
PROPOSERS = (
    Proposer(
        "email",
        "@",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_validator("@"),
        rf"\.(?:{MAIL_DOMAINS})$",
        MAIL_CUES,
        certain=True,
    ),
    Proposer(
        "ip",
        DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _regex_validator(rf"^(?>{OCTET}\.){{3}}{OCTET}$"),
        None,
        "address|client|from|host|ip|server",
        certain=True,
    ),
    Proposer(
        "card",
        DIGIT,
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _is_card_number,
        f"^(?:{CARD_ISSUERS})",
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    Proposer(
        "phone",
        DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        rf"^\+(?:{CALLING_CODES})",
        PHONE_CUES,
        certain=True,
    ),
    Proposer(
        "email",
        r"[\[(](?i:at)[\])]",
        rf"(?i)(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[a-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        None,
        rf"\W(?:{MAIL_DOMAINS})$",
        MAIL_CUES,
    ),
    Proposer(
        "phone",
        DIGIT,
        r"(?<![0-9])(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ -]?[0-9])",
        lambda value: when(
            value.rlike(r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-]"), True
        ),
        r"^\(?(?:0|[2-9][0-8][0-9]\D)",
        PHONE_CUES,
    ),
    Proposer(
        "ssn",
        DIGIT,
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        None,
        "social security|ssn",
    ),
    Proposer(
        "iban",
        DIGIT,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_valid_iban,
        f"^(?:{ACCOUNT_COUNTRIES})",
        "account|compte|cuenta|iban|konto",
    ),
    Proposer(
        "secret",
        "[-_AI][-_KSI0-9a-z]",
        rf"\b(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        _regex_validator("[0-9]|^[A-Z]++$"),
        f"^(?:{KEY_PREFIXES})",
        CREDENTIAL_WORDS,
    ),
    Proposer(
        "secret",
        "[:=]",
        rf"""(?<=[:="' ])(?=[^\s"']{{8}})(?<=(?i:{CREDENTIAL_WORDS}) ?[:=] ?["']?)[^\s"',;]*\w""",
        _regex_validator("[0-9]"),
        None,
        CREDENTIAL_WORDS,
    ),
    Proposer(
        "address",
        DIGIT,
        rf"\b[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{STREET_TYPES})\b",
        None,
        f"(?:{STREET_TYPES})$",
        "address|at|deliver|lives|ship",
    ),
    Proposer(
        "name",
        r"\p{Lu}",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ (?=\p{{Lu}})(?<!(?:{SALUTATIONS}) ).\p{{Ll}}++",
        None,
        f"^(?:{GIVEN_NAMES}) ",
        f"{SALUTATIONS}|name|regards|signed",
    ),
)
KINDS = list(dict.fromkeys(proposer.kind for proposer in PROPOSERS))


class Labeler(NamedTuple):
    """A labeling function that votes PII (1) or not PII (-1) when it fires, and otherwise abstains.

    ``accuracy`` is the prior accuracy, before fitting on the corpus.
    """

    name: str
    vote: int
    accuracy: float
    fires: Column


def build_labelers(
    proposer_index: Column, value: Column, before: Column, after: Column
) -> list[Labeler]:
    """Build the regex, gazetteer and context labelers for a candidate and its surrounding text."""

    def dispatch_by_proposer(
        build_check: Callable[[Proposer], Column | None],
    ) -> Column:
        checks = [
            (index, build_check(proposer)) for index, proposer in enumerate(PROPOSERS)
        ]
        return coalesce(
            *(
                when(proposer_index == i, check)
                for i, check in checks
                if check is not None
            )
        )

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iU)(?<!\p{{L}})(?:{cues})(?:\W+\w+){{0,2}}\W*$")

    is_valid = dispatch_by_proposer(
        lambda proposer: proposer.is_valid and proposer.is_valid(value)
    )
    in_gazetteer = dispatch_by_proposer(
        lambda proposer: proposer.listed and value.rlike(proposer.listed)
    )
    has_adjacent_alnum = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]")
    is_placeholder = value.rlike(f"(?i){PLACEHOLDERS}")
    # Cues also precede placeholders, so they are not evidence of PII in that case.
    has_context_cue = (
        dispatch_by_proposer(lambda proposer: is_preceded_by(proposer.cues))
        & ~is_placeholder
    )
    return [
        Labeler("valid", 1, 0.9, is_valid),
        Labeler("invalid", -1, 0.98, ~is_valid),
        Labeler("glued", -1, 0.8, has_adjacent_alnum),
        Labeler("listed", 1, 0.8, in_gazetteer),
        Labeler("unlisted", -1, 0.65, ~in_gazetteer),
        Labeler("placeholder", -1, 0.98, is_placeholder),
        Labeler("announced", 1, 0.85, has_context_cue),
        Labeler("other_number", -1, 0.9, is_preceded_by(NON_PII_NUMBER_CUES)),
    ]
