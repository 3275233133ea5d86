"""Candidate span extraction and weak labeling functions for personal data (PII) detection.

Each labeler votes 1 (personal), -1 (not personal) or 0 (abstain). Individual labelers may be noisy.
"""

import ipaddress
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

CONTEXT_CHARS = 40
N_FEATURES, FEATURE_BUCKETS = 6, 1 << 18

# Gazetteers: common given names and surnames in English, German, French and Spanish, major email
# providers, and capitalised words that are not personal names.
GIVEN_NAMES = frozenset(
    """ana andreas anna antonio barbara camille carlos carmen charles christine claire daniel david
    elizabeth emily emma francisco françois hans isabel jacques james jane javier jean jennifer
    jessica john josé joseph juan julia jürgen karen klaus laura linda louis lucía luis lukas manuel
    maria marie mary maría michael michel monika nathalie nicolas olivia patricia paul peter petra
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard davis dubois durand fernández fischer garcía gonzález hernández
    hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moore
    moreau müller pérez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner
    weber williams wilson""".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()
)
IMPERSONAL_WORDS = frozenset(
    """admin airport an and at avenue bank by call church city college company contact dear der die
    dr el for from hello hi hospital hotel in inc info institute la le les los ltd mr mrs ms museum
    new noreply of on park river road saint sales san school square street support the this to
    university with""".split()
)

_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
# Card numbers in four-digit groups with a major issuer's prefix.
_ISSUED_CARD = regex.compile(r"(?:4\d|5[1-5]|3[47]|6[05])\d\d(?:[ -]\d{4}){3}")
_NEGATIVE_CUE = regex.compile(
    r"\b(?:version|release|build|isbn|issn|order|invoice|serial|sku|part|model|tracking|section"
    r"|published|updated|posted|founded)\b\W*(?:\w+\W+)?$"
)
_WORD = regex.compile(r"\w+")


def _extract_digits(value: str) -> str:
    return regex.sub(r"[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(value: str) -> bool | None:
    digits = _extract_digits(value)
    return _passes_luhn(digits) if 13 <= len(digits) <= 19 else None


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


@dataclass(frozen=True)
class EntityType:
    """Detection and validation rules for one entity type.

    ``hint`` is a cheap prefilter regex that matches every text containing such a span. ``cues`` are
    context keywords that precede one. ``test`` validates the value, or returns None to abstain. For
    a ``distinctive`` type, the format alone is positive evidence. Matches of a ``certain`` type are
    accepted if and only if they pass ``test``, when one is set.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    test: Callable[[str], bool | None] | None = None
    distinctive: bool = False
    certain: bool = False


_MAIL_CUES = "e-?mail|mail|write|contact|courriel|correo"
_PHONE_CUES = "phone|tel|telefon|téléphone|teléfono|mobile|cell|fax|call"
_IP_CUES = "ip|ipv6|client|login|host"

# The lookbehinds don't change what matches; they avoid repeatedly rescanning long character runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        distinctive=True,
        certain=True,
    ),
    EntityType(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _IP_CUES,
        _is_ip,
        distinctive=True,
        certain=True,
    ),
    EntityType(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        _is_card,
        certain=True,
    ),
    EntityType(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        distinctive=True,
        certain=True,
    ),
    EntityType(
        "spelled_email",
        r"(?i)[ \[(]dot[ \])]|[\[(]at[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+"
        r"(?: ?[\[(]at[\])] ?[\w-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]++)++"
        r"| at [\w-]++(?: dot [\w-]++)++)",
        _MAIL_CUES,
        distinctive=True,
    ),
    EntityType(
        "ipv6",
        "[0-9]",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){3,7}(?![\w:])",
        _IP_CUES,
        _is_ipv6,
    ),
    EntityType(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "iban|account|konto|compte|cuenta|transfer",
        _is_iban,
    ),
    EntityType(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn|social security",
        _is_social_security_number,
    ),
    EntityType(
        "local_phone",
        "[0-9]",
        r"(?<![\w-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /][0-9]{6,8})(?![\w-])",
        _PHONE_CUES,
        distinctive=True,
    ),
    EntityType(
        "account",
        "[0-9]",
        r"(?<![\w.-])[0-9](?:[ -]?[0-9]){7,18}+(?![\w-])",
        "account|acct|card|passport|licen[cs]e|customer|patient|konto|compte|cuenta",
        _is_card,
    ),
    EntityType(
        "birth_date",
        "[0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    EntityType(
        "address",
        "[0-9]",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?:{_STREET_TYPES})\b",
        "address|lives?|resides?|home|ship|deliver",
        distinctive=True,
    ),
    EntityType(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\b",
        "mr|mrs|ms|dr|prof|dear|name|named|signed|contact|herr|frau|madame|monsieur|señora?",
    ),
)

_PATTERNS = {entity.name: regex.compile(entity.pattern) for entity in ENTITY_TYPES}
# A cue matches if at most two words separate it from the span.
_CUES = {
    entity.name: regex.compile(rf"\b(?:{entity.cues})\b\W*(?:\w+\W+){{0,2}}$")
    for entity in ENTITY_TYPES
}


class Candidate(NamedTuple):
    kind: EntityType
    start: int
    end: int
    value: str
    words: list[str]
    before: str
    after: str


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield (row index, candidate) pairs, ordered by row, ``ENTITY_TYPES`` order, then start."""
    hints = {entity.hint for entity in ENTITY_TYPES}
    hint_masks = {
        hint: np.asarray(pc.match_substring_regex(texts, hint), bool) for hint in hints
    }
    for row_idx in np.flatnonzero(np.any(list(hint_masks.values()), axis=0)).tolist():
        text = texts[row_idx].as_py()
        for entity in (
            entity for entity in ENTITY_TYPES if hint_masks[entity.hint][row_idx]
        ):
            # Allow overlapping name matches, since any two adjacent capitalised words may be one.
            for match in _PATTERNS[entity.name].finditer(
                text, overlapped=entity.name == "name"
            ):
                (start, end), value = match.span(), match[0]
                if entity.certain and entity.test and not entity.test(value):
                    continue
                before = text[max(start - CONTEXT_CHARS, 0) : start].lower()
                after = text[end : end + CONTEXT_CHARS].lower()
                words = _WORD.findall(value.lower())
                yield row_idx, Candidate(
                    entity, start, end, value, words, before, after
                )


def distinctive_format(span: Candidate) -> int:
    return int(span.kind.distinctive)


def valid_value(span: Candidate) -> int:
    is_valid = span.kind.test and span.kind.test(span.value)
    return {True: 1, False: -1, None: 0}[is_valid]


def placeholder(span: Candidate) -> int:
    digits = _extract_digits(span.value)
    is_dummy_number = len(digits) >= 8 and (
        len(set(digits)) == 1 or digits in "01234567890"
    )
    return -int(is_dummy_number or len(span.words) > 1 and len(set(span.words)) == 1)


def listed_given_name(span: Candidate) -> int:
    return int(
        span.kind.name in ("name", "email") and bool(GIVEN_NAMES & set(span.words[:1]))
    )


def listed_surname(span: Candidate) -> int:
    return int(
        span.kind.name in ("name", "email") and bool(SURNAMES & set(span.words[1:2]))
    )


def listed_provider(span: Candidate) -> int:
    if span.kind.name in ("email", "spelled_email"):
        return int(not MAIL_PROVIDERS.isdisjoint(span.words))
    return int(bool(_ISSUED_CARD.fullmatch(span.value)))


def impersonal_word(span: Candidate) -> int:
    words_to_check = {
        "name": span.words,
        "email": span.words[:1],
        "spelled_email": span.words[:1],
    }
    return -int(not IMPERSONAL_WORDS.isdisjoint(words_to_check.get(span.kind.name, ())))


def cue_before(span: Candidate) -> int:
    return int(bool(_CUES[span.kind.name].search(span.before)))


def counter_cue_before(span: Candidate) -> int:
    return -int(bool(_NEGATIVE_CUE.search(span.before)))


LABELERS = (
    distinctive_format,
    valid_value,
    placeholder,
    listed_given_name,
    listed_surname,
    listed_provider,
    impersonal_word,
    cue_before,
    counter_cue_before,
)


def votes(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def features(span: Candidate) -> list[int]:
    """Return hashed features for a span's type, shape, first and last words, and adjacent words."""
    shape = regex.sub(r"\p{L}+", "a", regex.sub(r"\d", "9", span.value))
    context_words = (_WORD.findall(span.before)[-1:], _WORD.findall(span.after)[:1])
    raw_features = ("", shape, span.words[:1], span.words[-1:], *context_words)
    feature_keys = (
        f"{span.kind.name} {i} {feature}" for i, feature in enumerate(raw_features)
    )
    return [zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in feature_keys]
