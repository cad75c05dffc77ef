"""Column functions for extracting tags, attributes, text and links from HTML.

Apply `sanitize` first. In its output, every `<` starts a tag, the next `>` ends it, and the tag
name is lowercase and followed by a space or that `>`. The other functions here and in `structure`
expect sanitized markup, which lets them use simple regular expressions.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.common import ColumnOrName, regexp_extract_or_null, let
from ledgerlake.functions.entities import escape_brackets, normalize_entities, unescape
from ledgerlake.functions.text import (
    SPACE,
    SPACE_CHARACTERS,
    clean_text,
    strip_whitespace,
)

TAG = "<[^>]*>"

# The inside of any tag, up to the first `>` that is not in a quoted value.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+"""

# An already normalized tag: lowercase, with double-quoted values that contain no angle brackets.
_PLAIN_ATTRIBUTES = r"""(?: [a-z]+="(?:[^"<>&]+|&amp;)*+")++"""
_PLAIN_TAG = rf"(?!script|style)/?[a-z][a-z0-9]*(?:>|{_PLAIN_ATTRIBUTES}>)"

# Constructs that can follow `<` but are neither tags nor text.
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = (
    rf"(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\z)"
)
_DECLARATION = r"(?:[!?]|/(?![a-z]))[^>]*>?"
_TRUNCATED_TAG = rf"/?[a-z]{_ATTRIBUTES}\z"
_HIDDEN = f"{_COMMENT}|{_SCRIPT_OR_STYLE}|{_DECLARATION}|{_TRUNCATED_TAG}"

# A page is tokenized into long, already normalized runs that start with text, and the individual
# hidden constructs, tags and entities between them. The most common tag pair is tried first.
_NORMALIZED_RUN = f"[^<&]+(?:(?:</td><td>|<{_PLAIN_TAG}|&amp;)[^<&]*)*+"
_HTML_TOKEN = (
    f"{_NORMALIZED_RUN}|(?is:<(?:{_HIDDEN}|/?[a-z]{_ATTRIBUTES}>|)|&[#a-z0-9]*;?)"
)
_TAG_NAME = r"^<(/?[^\s/<>&]+)"

# A full attribute, and a value on its own: double-quoted, single-quoted, unquoted or absent.
_OTHER_ATTRIBUTE = r"""[^\s/>][^\s/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""
_VALUE = r"""(?:\s*=\s*["']?)?+((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])[^\s>]*|)"""

# A link ends at its end tag, the next link or the end of its cell. Group 1 is its depth prefix.
_LINK = r"<(\d*)a[ >][^<]*(?:<(?!\1/?(?:a|t[dhr]|thead|tbody|tfoot|table)[ >])[^<]*)*+"


def sanitize(html: ColumnOrName) -> Column:
    """Normalize HTML, replacing comments, scripts and styles with the empty tag `<>`."""

    def normalize_token(token: Column) -> Column:
        def rewrite_token(tag_name: Column) -> Column:
            is_tag = tag_name != ""
            inner = escape_brackets(F.regexp_replace(token, rf"{_TAG_NAME}|>\z", ""))
            opening = F.when(is_tag, F.concat(F.lit("<"), tag_name, F.lit(" ")))
            return F.concat_ws(
                "", opening, normalize_entities(inner, is_tag), F.when(is_tag, ">")
            )

        return (
            F.when(~(token.startswith("<") | token.startswith("&")), token)
            .when(token.rlike(f"(?is)^<(?:{_HIDDEN})"), "<>")
            .otherwise(
                let(F.lower(F.regexp_extract(token, _TAG_NAME, 1)), rewrite_token)
            )
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(html, F.lit(_HTML_TOKEN), 0), normalize_token),
        "",
    )


def rename_tags(markup: Column, name: str, new_name: str) -> Column:
    """Rename all start and end tags called `name` to `new_name`."""
    return F.regexp_replace(
        markup, f"<(/?){re.escape(name.lower())}(?=[ >])", f"<$1{new_name}"
    )


def get_attribute(element: ColumnOrName, name: str) -> Column:
    """Return an attribute's value from the start tag of `element`, or null if it is absent."""
    name_pattern = rf"{re.escape(name)}(?=[\s/>=])"
    pattern = rf"(?i)^[^ >]++(?:[\s/]+|(?!{name_pattern}){_OTHER_ATTRIBUTE})*+{name_pattern}{_VALUE}"
    return unescape(regexp_extract_or_null(element, pattern), in_attribute=True)


def strip_tags(markup: Column) -> Column:
    """Extract the text, replacing each tag with a space and preserving existing whitespace."""
    return _replace_tags(markup, TAG, " ")


def visible_text(markup: Column) -> Column:
    """Return the cleaned text, or null if blank. For example, `<b>1</b>,234` becomes `1 ,234`."""
    return clean_text(strip_tags(markup))


def has_text(markup: ColumnOrName) -> Column:
    """Check whether `visible_text` is non-null, scanning only up to the first text character."""
    return F.rlike(markup, F.lit(f"^(?:{TAG}|{SPACE}+)*+[^{SPACE_CHARACTERS}]"))


def join_text_nodes(markup: Column, separator: str) -> Column:
    """Join the trimmed text nodes with `separator`, skipping blank ones."""
    boundary_pattern = f"(?<!{SPACE})(?:{SPACE}*+{TAG})++{SPACE}*"
    return strip_whitespace(_replace_tags(markup, boundary_pattern, separator))


def first_link(markup: ColumnOrName) -> Column:
    """Return the first `a` element, including its start tag, or null if there is none."""
    return regexp_extract_or_null(markup, _LINK, 0)


def link_text(link: ColumnOrName) -> Column:
    """Return a link's cleaned text. Inner tags add no space, so `<b>AB</b>C` becomes `ABC`."""
    return clean_text(unescape(F.regexp_replace(link, TAG, "")))


def link_target(link: ColumnOrName) -> Column:
    """Return a link's `href`, or null if it has none."""
    return get_attribute(link, "href")


def _replace_tags(markup: Column, pattern: str, replacement: str) -> Column:
    has_markup = markup.contains("<") | markup.contains("&")
    text = unescape(F.regexp_replace(markup, pattern, replacement))
    return F.when(has_markup, text).otherwise(markup)
