"""Generate training sentences for the PII model from corpus words, synthetic entities and hard negatives.

All values are randomly generated from templates. None is real personal data or a working credential.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from wayfeed.llm.pii_patterns import Span, luhn_remainder, find_pattern_spans

# In a template, ``{d3}`` expands to three digits and ``{d1-4}`` to between one and four; likewise for each alphabet.
# ``{w}`` is a lowercase word, ``{W}`` a capitalised word, ``{b}`` a byte value, and ``<...>`` marks the entity.
_ALPHABETS = {
    "d": string.digits,
    "x": string.digits + "abcdef",
    "C": string.ascii_uppercase,
    "U": string.digits + string.ascii_uppercase,
    "m": string.digits + string.ascii_letters,
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d*)-?(\d*)\}")

TEMPLATES = {
    "email": (
        "<{w}@{w}.com>",
        "<{w}.{w}@{w}.org>",
        "<{w}.{d2}@{w}{d0-1}.{w}.com>",
        "<{w}_{w}{d0-4}@{w}-{w}.co.uk>",
        "<{w} [at] {w} [dot] com>",
        "<{w}.{w}[at]{w}.net>",
        "<{w} (at) {w} (dot) org>",
        "<{w}{d0-2}(at){w}.de>",
    ),
    "ip": (
        "<{b}.{b}.{b}.{b}>",
        "<{b}.{b}.{b}.{b}>:{d2-5}",
        "<{x4}:{x4}:{x1-4}:{x4}:{x4}:{x1-4}:{x4}:{x4}>",
        "<2001:{x3-4}::{x1-4}:{x4}>",
    ),
    "card": (
        "<{d16}>",
        "<3{d14}>",
        "<{d4} {d4} {d4} {d4}>",
        "<{d4}-{d4}-{d4}-{d4}>",
        "<3{d3} {d6} {d5}>",
    ),
    "phone": (
        "<+{d1} ({d3}) {d3}-{d4}>",
        "<+{d2} {d2-3} {d3-4} {d4}>",
        "<+{d10-12}>",
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "<{d3}.{d3}.{d4}>",
        "<0{d2} {d4} {d4}>",
        "<0{d1} {d2} {d2} {d2} {d2}>",
        "phone: <{d3-5} {d6-7}>",
        "tel. <{d10}>",
    ),
    "national_id": ("<{d3}-{d2}-{d4}>", "SSN <{d9}>", "SSN: <{d3} {d2} {d4}>"),
    "secret": (
        "<AKIA{U16}>",
        "<ghp_{m36}>",
        "<sk-{m32-48}>",
        "password=<{m7-20}{d1}>",
        "password=<{x12-32}>",
        "password: <{w}{d1-4}>",
        'token = "<{x32-64}>"',
        "api_key=<{m20-40}>",
        'secret: "<{m16-40}>"',
        "Bearer <{m24-60}>",
    ),
    "person": (
        "Mr. <{W}>",
        "Mr <{W} {W}>",
        "Mrs. <{W} {W}>",
        "Ms <{W}>",
        "Dr. <{W} {W}>",
        "Prof. <{W}>",
    ),
    "": (
        "{d1-4}",
        "{d5-20}",
        "{d16}",
        "{d15-19}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "{d1-3} {d1-3} {d1-3}",
        "{d1-2}.{d1-2}",
        "{d1-3},{d3},{d3}",
        "${d1-4}.{d2}",
        "{d1-2}%",
        "19{d2}-20{d2}",
        "20{d2}-0{d1}-1{d1}",
        "{d2}.{d2}.20{d2}",
        "{d1-2}/{d1-2}/19{d2}",
        "{d2}:{d2}:{d2}",
        "({d4})",
        "[{d1-3}]",
        "Version {d1}.{d1}",
        "version {d1}",
        "v{d1}.{d1-2}.{d1-2}",
        "{d1}.{d1-2}.{d4}.{d1-3}",
        "{b}.{b}.9{d2}.{b}",
        "{U2-4}-{U2} {d1}.{d1}",
        "ISBN 978-{d1}-{d3}-{d5}-{d1}",
        "commit {x7-40}",
        "{x32-64}",
        "#{x6}",
        "{w}{d1-3}",
        "{W}{w}{w}{w}{w}",
        "{w}{W}{W}{W}",
        "{C20-24}",
        "{w}={d1-6}",
        "@{w}",
        "{w}.com/{w}/{d1-6}",
        "password {w}",
        "{d1-3} ms {w}",
    ),
}
ENTITY_TYPES = tuple(entity_type for entity_type in TEMPLATES if entity_type)
_FILLER_WORDS = (
    "the",
    "of",
    "and",
    "at",
    "please",
    "write",
    "call",
    "office",
    "number",
    "garden",
    "morning",
    "river",
)
_PUNCTUATION_FORMATS = (
    "{}",
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "({})",
    "{}!!",
    "{};",
    "{}***",
)


def generate_synthetic_sentences(
    corpus_words: Sequence[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate sentences with labelled entity spans. The output is deterministic for the same input words."""
    rng = Random(0)
    words = [*_FILLER_WORDS, *corpus_words]
    template_words = [
        word.lower()
        for word in words
        if word.isascii() and word.isalpha() and len(word) > 2
    ]
    sentences = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            entity_type = rng.choice(ENTITY_TYPES) if rng.random() < 0.5 else ""
            value = rng.choice(_PUNCTUATION_FORMATS).format(
                _fill_template(rng.choice(TEMPLATES[entity_type]), template_words, rng)
            )
            text += "".join(
                f"{word} "
                for word in rng.choices(words, k=rng.choice((0, 1, 2, 3, 3, 4)))
            )
            if entity_type:
                prefix, entity, suffix = re.split("[<>]", value)
                value = (
                    prefix
                    + (_with_check_digit(entity) if entity_type == "card" else entity)
                    + suffix
                )
                spans.append(
                    Span(
                        entity_type,
                        len(text) + len(prefix),
                        len(text) + len(prefix) + len(entity),
                    )
                )
            elif find_pattern_spans(value):
                continue  # Skip hard negatives that happen to match a PII pattern.
            text += f"{value} "
        sentences.append(
            (text + " ".join(rng.choices(words, k=rng.randint(0, 3))), spans)
        )
    return sentences


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_length), int(max_length or min_length)),
                )
            )
        if name == "b":
            return str(rng.randrange(256))
        return rng.choice(words).capitalize() if name == "W" else rng.choice(words)

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def _with_check_digit(number: str) -> str:
    return number[:-1] + str(-luhn_remainder(re.sub(r"\D", "", number)[:-1] + "0") % 10)
