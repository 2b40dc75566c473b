"""PII kind definitions, each with a permissive regex for candidate spans and the labelers that vote on them.

The patterns use possessive quantifiers and anchored starts so that they match in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from siftwork.llm.spans import let

# Gazetteers: common English, German, French and Spanish given and family names, plus other keywords by category.
_GIVEN_NAMES = (
    "alice andreas anna antonio barbara carlos carmen charles daniel david elizabeth emily emma francisco hans james "
    "jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa lucas manuel "
    "maria marie maría mark mary matthew michael michel nathalie olivia patricia paul peter philippe pierre richard "
    "robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
_FAMILY_NAMES = (
    "anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hoffmann jackson "
    "johnson jones lee lopez lópez martin martinez martínez meyer miller moore moreau müller petit pérez rodriguez "
    "rodríguez schmidt schneider smith sánchez taylor thompson wagner weber white williams wilson"
)
_INSTITUTION_WORDS = (
    "avenue bank college commons company corporation county department foundation hospital inc institute licence "
    "license ltd museum river road school software states street university"
)
_ROLE_MAILBOXES = (
    "abuse admin contact help info noreply office postmaster sales support webmaster"
)
_TOP_DOMAINS = "com de edu es fr gov io net org uk"
_CARD_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 65"
_CALLING_CODES = r"\+1 \+33 \+34 \+39 \+41 \+43 \+44 \+49 \+52 \+61 \+81 \+86 \+91"
_PRIVATE_NETWORKS = r"0\. 10\. 127\. 192\.168\. 255\."
_IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it nl no pl pt se"
_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Terrace"
)
_NAME_CUES = "mr mrs ms miss dr prof herr frau madame monsieur señor señora dear name named signed regards sincerely"
_PERSONAL_WORDS = "my his her your contact customer employee patient"
_TECHNICAL_WORDS = "build invoice isbn order release section serial sku version"


@dataclass(frozen=True)
class Labeler:
    """A weak-supervision labeling function that either fires on a match or abstains.

    ``recall`` and ``false_rate`` are initial estimates of its true positive and false positive rates. It casts a
    positive vote if ``recall`` exceeds ``false_rate``, and a negative vote otherwise.
    """

    name: str
    fires: Callable[[Column], Column]
    recall: float
    false_rate: float

    @property
    def supports(self) -> bool:
        return self.recall > self.false_rate


@dataclass(frozen=True)
class PiiKind:
    """A category of PII. A match whose value passes ``is_certain`` is PII regardless of the labelers' votes.

    ``trigger`` is a cheap prefilter pattern that every match contains, so texts without it can be skipped.
    """

    name: str
    pattern: str
    labelers: tuple[Labeler, ...]
    is_certain: Callable[[Column], Column] | None = None
    trigger: str = "[0-9]"


def _any_of(words: str) -> str:
    return f"(?iU:{'|'.join(words.split())})"


def _regex_labeler(
    name: str, field: str, pattern: str, recall: float, false_rate: float
) -> Labeler:
    return Labeler(name, lambda match: match[field].rlike(pattern), recall, false_rate)


def _format_labeler(pattern: str) -> Labeler:
    return _regex_labeler(
        "regex: usual form", "value", rf"\A(?:{pattern})\z", 0.7, 0.03
    )


def _malformed_labeler(is_valid: Callable[[Column], Column]) -> Labeler:
    return Labeler(
        "regex: malformed", lambda match: ~is_valid(match["value"]), 0.0001, 0.5
    )


def _prefix_labeler(words: str, followed_by: str = "") -> Labeler:
    return _regex_labeler(
        "gazetteer: known start", "value", rf"\A{_any_of(words)}{followed_by}", 0.3, 0.2
    )


def _suffix_labeler(words: str) -> Labeler:
    return _regex_labeler(
        "gazetteer: known end", "value", rf"\W{_any_of(words)}\z", 0.3, 0.05
    )


def _impersonal_labeler(pattern: str) -> Labeler:
    return _regex_labeler("gazetteer: impersonal", "value", pattern, 0.001, 0.2)


def _context_cue_labeler(words: str) -> Labeler:
    pattern = (
        rf"\b{_any_of(words)}(?: (?:me|us|number|no|address|is|at|on))*+[\s.,:#]*\z"
    )
    return _regex_labeler("context: cue", "before", pattern, 0.5, 0.005)


_PERSONAL_CONTEXT_LABELER = _regex_labeler(
    "context: personal", "before", rf"\b{_any_of(_PERSONAL_WORDS)}\b", 0.25, 0.2
)
_TECHNICAL_CONTEXT_LABELER = _regex_labeler(
    "context: technical",
    "before",
    rf"\b{_any_of(_TECHNICAL_WORDS)}\b.{{0,12}}\z",
    0.002,
    0.2,
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid_card_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_card_number)


def _is_iban(value: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_HIDDEN_AT = r" ?[\[(]at[\])] ?"
_HIDDEN_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            _suffix_labeler(_TOP_DOMAINS),
            _impersonal_labeler(rf"\A{_any_of(_ROLE_MAILBOXES)}@"),
            _context_cue_labeler("mail email write"),
            _PERSONAL_CONTEXT_LABELER,
        ),
        is_certain=lambda value: lit(True),
        trigger="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        (
            _malformed_labeler(_is_ip),
            _impersonal_labeler(rf"\A{_any_of(_PRIVATE_NETWORKS)}"),
            _context_cue_labeler("ip client host"),
            _TECHNICAL_CONTEXT_LABELER,
        ),
        is_certain=_is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        (
            _malformed_labeler(_is_card),
            _prefix_labeler(_CARD_ISSUERS, ".{12}"),
            _context_cue_labeler("amex card mastercard visa"),
            _TECHNICAL_CONTEXT_LABELER,
        ),
        is_certain=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        (
            _malformed_labeler(_is_phone),
            _prefix_labeler(_CALLING_CODES),
            _context_cue_labeler(_PHONE_CUES),
            _PERSONAL_CONTEXT_LABELER,
        ),
        is_certain=_is_phone,
    ),
    PiiKind(
        "ipv6",
        rf"(?<![\w:])(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})(?!:?\w)",
        (
            _format_labeler("[23][^:]{3}:.*"),
            _impersonal_labeler(r"\A(?i:f[c-f])"),
            _context_cue_labeler("ip ipv6 client host"),
            _TECHNICAL_CONTEXT_LABELER,
        ),
        trigger=":[0-9A-Fa-f]{0,4}:",
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?!\w|[.-][0-9])",
        (
            _format_labeler(r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}"),
            _context_cue_labeler(_PHONE_CUES),
            _PERSONAL_CONTEXT_LABELER,
            _TECHNICAL_CONTEXT_LABELER,
        ),
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        (
            _format_labeler(r"\d{3}-\d\d-\d{4}"),
            _malformed_labeler(
                lambda value: ~_extract_digits(value).rlike(
                    r"\A(?:000|666|9|...00|.....0000)"
                )
            ),
            _context_cue_labeler("ssn security"),
            _PERSONAL_CONTEXT_LABELER,
            _TECHNICAL_CONTEXT_LABELER,
        ),
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        (
            Labeler(
                "regex: checksum", lambda match: _is_iban(match["value"]), 0.9, 0.01
            ),
            _prefix_labeler(_IBAN_COUNTRIES),
            _context_cue_labeler("account iban konto"),
            _PERSONAL_CONTEXT_LABELER,
        ),
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})(?!\w)",
        (
            _context_cue_labeler("birth birthday born dob geboren nacida nacido"),
            _PERSONAL_CONTEXT_LABELER,
            _TECHNICAL_CONTEXT_LABELER,
        ),
    ),
    PiiKind(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        (
            _format_labeler(r"\d+ .* (?:Street|Avenue|Road)"),
            _suffix_labeler(_STREET_TYPES),
            _context_cue_labeler("address live lives"),
            _PERSONAL_CONTEXT_LABELER,
        ),
    ),
    PiiKind(
        "hidden_email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_HIDDEN_AT}[A-Za-z0-9-]++(?:{_HIDDEN_DOT}[A-Za-z0-9-]++)++",
        (
            _format_labeler(r".*[\[(]dot[\])].*"),
            _suffix_labeler(_TOP_DOMAINS),
            _context_cue_labeler("mail email write"),
            _PERSONAL_CONTEXT_LABELER,
        ),
        trigger=r"[\[(]at[\])]",
    ),
    PiiKind(
        "name",
        rf"(?={_CAPITALISED[:-2]})(?<!\p{{L}})(?!{_any_of(f'{_NAME_CUES} {_PERSONAL_WORDS}')} )"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}(?!\p{{L}})",
        (
            _malformed_labeler(lambda value: ~value.rlike(r"\A(\S+) \1\b")),
            _prefix_labeler(_GIVEN_NAMES, " "),
            _suffix_labeler(_FAMILY_NAMES),
            _impersonal_labeler(rf"\b{_any_of(_INSTITUTION_WORDS)}\b"),
            _context_cue_labeler(_NAME_CUES),
            _PERSONAL_CONTEXT_LABELER,
        ),
        trigger=" ",
    ),
)
