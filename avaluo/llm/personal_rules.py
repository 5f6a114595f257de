"""Personal data detection rules: candidate span kinds and the labelers that vote on them.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and
avoid stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substring,
    translate,
    when,
)

from avaluo.llm.spans import let

# Gazetteers. Entries are whitespace-separated and matched case-insensitively.
GIVEN_NAMES = """ana anna carlos carmen david elizabeth emma hans james jane jean jennifer john josé
    juan julia laura linda luis maria marie mary maría michael mohammed peter pierre robert sarah
    sophie thomas william"""
SURNAMES = """bernard brown davis doe dubois fischer garcia garcía gonzález hernández johnson jones
    lópez martin martínez miller müller pérez rodríguez schmidt schneider smith taylor williams"""
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
MAIL_DOMAINS = "com de edu es fr gov io mx net org uk"
CALLING_CODES = r"\+1 \+33 \+34 \+44 \+49 \+52 \+55 \+81 \+86 \+91"
CARD_ISSUERS = "34 37 4 51 52 53 54 55 6011 62 65"
IBAN_COUNTRIES = "at be ch de es fr gb it nl pt"
KEY_PREFIXES = "akia ghp_ glpat- sk- sk_live_ xoxb-"
# Capitalised words that indicate a title or an organisation rather than a person.
NON_PERSONAL_WORDS = """and bank city company das der die el for la las le les license los new of
    public rights the united university"""
# Context words that precede a non-personal code or number.
NON_PERSONAL_CUES = (
    "build checksum commit invoice isbn md5 order release serial sha sku version"
)


def _regex_alternation(entries: str) -> str:
    return f"(?:{'|'.join(entries.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def validate_digits(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = substring(digits, -position, 1)
            doubled = translate(digit, "0123456789", "0246813579")
            return acc + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), validate_digits)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: moving the first four characters to the end gives 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data. Matches of ``pattern`` are its candidates.

    If ``certain`` is set, a candidate is personal data if and only if it passes ``valid``;
    otherwise the classifier decides. ``openings``, ``endings`` and ``cues`` list typical prefixes,
    suffixes and preceding context words. ``needs`` names the prefilter a text must pass to be
    searched.
    """

    name: str
    pattern: str
    needs: str = "digit"
    valid: Callable[[Column], Column] | None = None
    certain: bool = False
    openings: str = ""
    endings: str = ""
    cues: str = ""


_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at",
        valid=isnotnull,
        certain=True,
        endings=MAIL_DOMAINS,
        cues="contact correo courriel email mail mailto write",
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        valid=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        certain=True,
        cues="address client from host ip login server",
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=_is_card,
        certain=True,
        openings=CARD_ISSUERS,
        cues="card carte credit debit karte mastercard tarjeta visa",
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="plus",
        valid=lambda value: length(_extract_digits(value)).isin(*range(8, 16)),
        certain=True,
        openings=CALLING_CODES,
        cues=_PHONE_CUES,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![(0-9+]|[0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        valid=lambda value: length(_extract_digits(value)) == 10,
        cues=_PHONE_CUES,
    ),
    PersonalDataKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="id security ssn taxpayer",
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        valid=_is_iban,
        openings=IBAN_COUNTRIES,
        cues="account compte cuenta iban konto",
    ),
    PersonalDataKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        openings=KEY_PREFIXES,
        cues="apikey bearer key passwd password secret token",
    ),
    PersonalDataKind(
        "address",
        r"[0-9](?<![0-9.-][0-9])[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        endings=STREET_TYPES,
        cues="address adresse deliver dirección live lives ship",
    ),
    PersonalDataKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?!ear |err |rau |rs? )\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        needs="nothing",
        openings=rf"(?:\S+\s)?{_regex_alternation(GIVEN_NAMES)}\s",
        endings=SURNAMES,
        cues="dear dr frau herr madame monsieur mr mrs ms name named prof señor señora",
    ),
)


def _vote_if(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _preceded_by(span: Column, words: str) -> Column:
    """Check whether any of ``words`` is among the three words before the span."""
    return span["before"].rlike(
        rf"(?iU)(?<!\p{{L}}){_regex_alternation(words)}(?:\W+\w+){{0,2}}\W+$"
    )


def _well_formed(kind: PersonalDataKind, span: Column) -> Column:
    return when(kind.valid(span["value"]), 1).otherwise(-1) if kind.valid else lit(0)


def _inside_a_word(kind: PersonalDataKind, span: Column) -> Column:
    return _vote_if(
        span["before"].rlike(r"[A-Za-z]\z") | span["after"].rlike("^[A-Za-z]"), -1
    )


def _repetitive_value(kind: PersonalDataKind, span: Column) -> Column:
    return _vote_if(span["value"].rlike(r"^\W*+(\w)(?:\W*+\1)++$|^(\S++) \2(?!\S)"), -1)


def _known_prefix(kind: PersonalDataKind, span: Column) -> Column:
    has_prefix = span["value"].rlike(f"(?iU)^{_regex_alternation(kind.openings)}")
    return _vote_if(has_prefix, 1) if kind.openings else lit(0)


def _known_suffix(kind: PersonalDataKind, span: Column) -> Column:
    has_suffix = span["value"].rlike(f"(?iU)[ .]{_regex_alternation(kind.endings)}$")
    return _vote_if(has_suffix, 1) if kind.endings else lit(0)


def _non_personal_word(kind: PersonalDataKind, span: Column) -> Column:
    return _vote_if(
        span["value"].rlike(
            rf"(?i)(?<!\S){_regex_alternation(NON_PERSONAL_WORDS)}(?!\S)"
        ),
        -1,
    )


def _personal_cue(kind: PersonalDataKind, span: Column) -> Column:
    return _vote_if(_preceded_by(span, kind.cues), 1)


def _non_personal_cue(kind: PersonalDataKind, span: Column) -> Column:
    return _vote_if(_preceded_by(span, NON_PERSONAL_CUES), -1)


# Each labeler takes a kind and a span, and votes 1 (personal), -1 (not personal) or 0 (abstain).
LABELERS: dict[str, Callable[[PersonalDataKind, Column], Column]] = {
    "regex: well formed": _well_formed,
    "regex: inside a word": _inside_a_word,
    "regex: repetitive": _repetitive_value,
    "gazetteer: known opening": _known_prefix,
    "gazetteer: known ending": _known_suffix,
    "gazetteer: impersonal word": _non_personal_word,
    "context: personal cue": _personal_cue,
    "context: impersonal cue": _non_personal_cue,
}
