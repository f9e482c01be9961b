"""Regex detection of PII in standard formats, and format augmentation for training data."""

from __future__ import annotations

import re
import string
from random import Random

from coverbook.llm.spans import Span


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(undoubled) + sum(value // 10 + value % 10 for value in doubled)
    ) % 10 == 0


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    return 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits)


# Maps each kind to (trigger characters, pattern, validator). A match needs at least one trigger
# character. The first two patterns have optional suffixes so that a run without the suffix is
# consumed once instead of being retried at every offset.
RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: match[1],
    ),
    "ip": (
        "0123456789",
        re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"),
        _is_ipv4_address,
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}
KINDS = tuple(RULES)


def rule_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by start and kind."""
    spans = [
        (kind, *match.span())
        for kind, (trigger_chars, pattern, validator) in RULES.items()
        if any(character in text for character in trigger_chars)
        for match in pattern.finditer(text)
        if validator(match)
    ]
    return sorted(spans, key=lambda span: span[1])


# PII formats that the patterns miss, and similar-looking non-PII values. # is a digit placeholder.
OBFUSCATED_AT_SIGNS = (" [at] ", "(at)", "[at]", " (at) ")
DOMAIN_SUFFIXES = ("com", "org", "net", "de", "co.uk")
PHONE_TEMPLATES = (
    *("(###) ###-####", "###-###-####", "###.###.####"),
    *("+## ## #### ####", "+###########"),
)
CARD_TEMPLATES = ("#### #### #### ####", "####-####-####-####", "####.####.####.####")
NON_PII_TEMPLATES = (
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-##-## ##:##",
        "####-####",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#######",
        "(####)",
        "[##]",
        "###-###",
        "#, ##, ###",
    ),
    *("###-#-##-######-#", "#-###-#####-#", "##.####, -##.####"),
    *("#.#", "#.##.#", "#.#####", "$#,###.##", "#,###,###", "##%", "+##"),
    *("@", "@team", "at", "a.b"),
)


def _fill_digit_template(template: str, rng: Random) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))


def augment_value(kind: str, value: str, rng: Random) -> tuple[str | None, str]:
    """Randomly keep a labelled value, vary its format, or return a hard negative with no kind."""
    if rng.random() < 0.25:
        return None, _fill_digit_template(rng.choice(NON_PII_TEMPLATES), rng)
    if rng.random() < 0.35:
        return kind, value
    match kind:
        case "email":
            local_part = rng.choice(["", ".", "_"]).join(
                [_random_word(rng), _random_word(rng)]
            )
            domain = f"{_random_word(rng)}.{rng.choice([value.rpartition('.')[2], *DOMAIN_SUFFIXES])}"
            return kind, local_part + rng.choice(("@", *OBFUSCATED_AT_SIGNS)) + domain
        case "ip":
            return kind, "[.]".join(value.rsplit(".", rng.choice([1, 3])))
        case "phone":
            return kind, _fill_digit_template(rng.choice(PHONE_TEMPLATES), rng)
        case "card":
            return kind, _fill_digit_template(rng.choice(CARD_TEMPLATES), rng)
    return kind, value


def is_plausible(kind: str, value: str) -> bool:
    """Validate a value's format and numeric constraints, as the tagger can't tell digits apart."""
    digits = "" if any(map(str.isalpha, value)) else _extract_digits(value)
    match kind:
        case "email":
            return bool(re.search(r"\S ?(@|[\[(]at[\])]) ?\S+\.\S", value))
        case "ip":
            octets = (
                re.findall("[0-9]+", value) if digits and value.count(".") == 3 else []
            )
            return len(octets) == 4 and all(
                len(octet) <= 3 and int(octet) <= 255 for octet in octets
            )
        case "phone":
            return 10 <= len(digits) <= 15 and digits != value
        case "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return True
