"""Generate training examples for the personal data tagger from unlabelled text.

Patterns provide weak labels where they match. For the rest, synthetic entities are inserted into
real text: once after an identifying cue, and again elsewhere without one. About as many hard
negatives use the same formats but never have a cue, so only skip edges can distinguish an uncued
mention from a negative.
"""

import random
import re
import zlib

from ledgerlake.llm.personal_patterns import Span, match_patterns

# Cue words that commonly precede each kind of entity, in English, German, French and Spanish.
_CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "name is",
        "signed by",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
    ),
    "phone": (
        "call",
        "phone:",
        "tel.",
        "fax",
        "mobile",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "card": ("card", "card number", "Visa", "Kreditkarte", "carte", "tarjeta"),
}
# Number formats, with # as a digit placeholder. Shorter formats use the trailing digits.
_ENTITY_FORMATS = {
    "phone": (
        "###-###-####",
        "(###) ###-####",
        "###.###.####",
        "##########",
        "###-####",
    ),
    "card": (
        "################",
        "####-####-####-####",
        "####.####.####.####",
        "****####",
    ),
}
_SYLLABLES = [
    consonant + ending
    for consonant in "bdfgjklmnprstvz"
    for ending in ("a", "e", "i", "o", "ur")
]
_ENTITIES_PER_TEXT = 4
_WORDS_PER_MENTION = 4

# (cue, mention text, entity kind). The kind is None for negative examples.
_Mention = tuple[str, str, str | None]


def plant_entities(text: str) -> tuple[str, list[Span]]:
    """Insert synthetic entities and hard negatives between the words of a text.

    Returns the augmented text and all its personal data spans. Deterministic for a given text.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    word_starts = [0, *[match.end() for match in re.finditer(r"\s(?=[^\W\d])", text)]]
    mentions: list[_Mention] = []
    for entity_mentions in (
        _generate_entity_mentions(rng) for _ in range(_ENTITIES_PER_TEXT)
    ):
        if (len(mentions) + len(entity_mentions)) * _WORDS_PER_MENTION <= len(
            word_starts
        ):
            mentions += entity_mentions
    positions = rng.sample(word_starts, len(mentions))

    augmented, spans, cursor = "", [], 0
    for position, (cue, mention, kind) in sorted(zip(positions, mentions)):
        augmented += text[cursor:position] + (f"{cue} " if cue else "")
        if kind:
            spans.append(Span(kind, len(augmented), len(augmented) + len(mention)))
        separator = (
            rng.choice([" ", " ", " ", ", "])
            if text[position : position + 1].islower()
            else ". "
        )
        augmented = augmented + mention + separator
        cursor = position
    augmented += text[cursor:]
    return augmented, match_patterns(augmented) + spans


def _generate_entity_mentions(rng: random.Random) -> list[_Mention]:
    """Generate the mentions of one entity or hard negative, with the primary mention first."""

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    def format_digits(template: str) -> str:
        return template.replace("#", "{}").format(*digits[-template.count("#") :])

    first_name = generate_word().title()
    last_name = generate_word().title()
    digits = rng.choices("0123456789", k=16)
    kind = rng.choice(["name"] * 5 + ["phone"] * 3 + ["card"] * 2 + ["email", "ip"])
    if kind == "ip":
        groups = [f"{rng.randrange(1 << 16):x}" for _ in range(8)]
        compressed_groups = [
            *groups[: rng.randint(2, 4)],
            "",
            *groups[rng.randint(6, 7) :],
        ]
        address = ":".join(rng.choice([groups, compressed_groups]))
        return [("", address, kind), ("", format_digits("##:##:##"), None)]
    if kind == "email":
        address = f"{first_name}.{last_name}@{generate_word()}.example".lower()
        obfuscated = address.replace("@", "[at]").replace(".example", "[dot]example")
        return [("", rng.choice([address, obfuscated]), kind), ("", first_name, "name")]

    names = [last_name, last_name, f"{first_name} {last_name}", f"{last_name}'s"]
    variants = (
        names if kind == "name" else list(map(format_digits, _ENTITY_FORMATS[kind]))
    )
    primary_mention, cue = rng.choice(variants), rng.choice(_CUES[kind])
    repeats = [
        rng.choice([primary_mention, *variants])
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 10]))
    ]
    if rng.random() < 0.5:
        if kind == "name" and rng.random() < 0.3:
            heading = " ".join(generate_word() for _ in range(rng.randint(1, 12)))
            repeats = [rng.choice([heading.title(), heading.upper()])] * rng.randint(
                1, 3
            )
        return [("", mention, None) for mention in (primary_mention, *repeats)]
    if kind == "phone" and rng.random() < 0.3:
        cue, primary_mention = "", f"+1 {variants[rng.randrange(2)]}"
    return [(cue, primary_mention, kind), *[("", repeat, kind) for repeat in repeats]]
