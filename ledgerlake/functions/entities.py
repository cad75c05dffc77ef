"""HTML entity decoding according to the HTML5 rules.

Decoding has two phases. `normalize_entities` runs once per page and decodes everything except the
few characters that would change its structure. `unescape` cheaply restores those after a text or
attribute value has been extracted.
"""

import json
from functools import reduce
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, let, null_if

_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_ATTRIBUTE_ESCAPES = _TEXT_ESCAPES | {'"': "&quot;", "'": "&#39;", " ": "&#32;"}

# Spark map lookups are linear scans, so put the most common characters first.
_NAMED_ENTITIES_JSON = json.dumps(
    dict(sorted(html5.items(), key=lambda entry: entry[1]))
)

_ENTITY = r"^(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+;)"

# Legacy entities such as `amp` and `nbsp` are also recognized without a trailing semicolon.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_UNTERMINATED_ENTITY = f"^(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"

# Numeric entities 128 to 159 map to Windows-1252 characters rather than control codes.
_CP1252_MAP = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(128, 160)
}
_CONTROL_CODES = "".join(code for code, character in _CP1252_MAP.items() if character)
_CP1252_CHARACTERS = "".join(_CP1252_MAP.values())

# Control characters and Unicode noncharacters, which decode to an empty string.
_INVALID_CHARACTERS = r"[\x01-\x08\x0b\x0e-\x1f\x7f\p{IsNoncharacter_Code_Point}]"


def normalize_entities(text: Column, in_attribute: Column) -> Column:
    """Decode named and numeric entities, leaving only structural characters escaped.

    Unknown entities are preserved as literal text. When `in_attribute` is true, so is a name with
    no semicolon followed by `=`, a letter or a digit, which keeps query strings such as
    `?a=1&copy=2` intact.
    """

    def decode_leading_entity(fragment: Column, idx: Column) -> Column:
        def try_decode(acc: Column, entity: Column) -> Column:
            suffix = F.substr(fragment, F.length(entity) + 1)
            return F.coalesce(
                acc, F.concat(let(_decode_entity(entity), escape_character), suffix)
            )

        entity_match = F.regexp_extract(fragment, _ENTITY, 0)
        legacy_match = F.when(
            in_attribute,
            F.regexp_extract(fragment, f"{_UNTERMINATED_ENTITY}(?![=A-Za-z0-9])", 0),
        ).otherwise(F.regexp_extract(fragment, _UNTERMINATED_ENTITY, 0))
        candidates = F.array_remove(F.array(entity_match, legacy_match), "")
        decoded = F.aggregate(candidates, F.lit(None).cast("string"), try_decode)
        literal_text = F.concat(F.lit(_TEXT_ESCAPES["&"]), fragment)
        return F.when(idx == 0, fragment).otherwise(F.coalesce(decoded, literal_text))

    def escape_character(character: Column) -> Column:
        escaped_text = _replace_all(character, _TEXT_ESCAPES)
        return F.when(
            in_attribute, _replace_all(character, _ATTRIBUTE_ESCAPES)
        ).otherwise(escaped_text)

    return F.array_join(F.transform(F.split(text, "&"), decode_leading_entity), "")


def escape_brackets(text: Column) -> Column:
    """Escape `<` and `>` as HTML entities."""
    return _replace_all(text, {bracket: _TEXT_ESCAPES[bracket] for bracket in "<>"})


def unescape(text: ColumnOrName, in_attribute: bool = False) -> Column:
    """Restore the characters that `normalize_entities` left escaped."""
    escapes = _ATTRIBUTE_ESCAPES if in_attribute else _TEXT_ESCAPES
    return _replace_all(
        text, {escape: character for character, escape in reversed(escapes.items())}
    )


def _replace_all(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: F.replace(acc, F.lit(old), F.lit(replacements[old])),
        replacements,
        text,
    )


def _decode_entity(entity: Column) -> Column:
    decoded_named = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>"), entity
    )
    decoded_numeric = let(_parse_code_point(entity), _from_code_point)
    return F.when(entity.startswith("#"), decoded_numeric).otherwise(decoded_named)


def _parse_code_point(entity: Column) -> Column:
    """Parse the code point in `#233;` or `#xE9;`; null if zero or over seven significant digits."""
    digits = null_if(F.regexp_extract(entity, r"(?i)^#x?+0*+(\w{1,7});?\z", 1), "")
    return (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("int")
    )


def _from_code_point(code: Column) -> Column:
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code)), "UTF-32")
    is_valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    text = F.regexp_replace(character, _INVALID_CHARACTERS, "")
    remapped = F.translate(text, _CONTROL_CODES, _CP1252_CHARACTERS)
    return F.when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")
