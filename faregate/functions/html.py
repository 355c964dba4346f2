"""Column expressions that find the ``href`` of every ``<a>`` element in HTML text.

Everything here is a built-in Spark expression (regular expressions, higher-order
array functions), so link extraction never leaves the JVM: the page-level regular
expressions are code-generated and only the small per-link decoding lambda is
evaluated by the interpreter.  Patterns use Java regex syntax.

The rules follow what an HTML parser reports for anchors:

* text inside ``<!-- -->``, ``<script>`` and ``<style>`` holds no elements;
* tag and attribute names are case-insensitive;
* a tag is the text from ``<a`` plus white space up to the first ``>`` that is
  not inside a quoted attribute value;
* only the attribute named exactly ``href`` counts (``data-href`` does not); when
  it is repeated, the first one wins;
* the value is double-quoted, single-quoted or unquoted (up to white space or
  ``>``), with character references decoded and nothing trimmed or resolved.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts and styles: their text is not markup.
NON_MARKUP_RE = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"

# The same, or a whole tag (group 1), whose quoted values may hold '<!--' without starting a comment.
NON_MARKUP_OR_TAG_RE = NON_MARKUP_RE + r"""|(<[a-z](?:[^>=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>)"""

# One attribute inside a tag: group 1 is the name, group 2 the raw value (quotes kept).
# Used by the reference statement that restates link extraction attribute by attribute.
ATTRIBUTE_RE = r"""(?s)\s([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?"""

# One anchor start tag that has an href: attributes before it are skipped whole (so an
# 'href=' inside another attribute's quoted value does not count) and group 1 is the raw
# value of the first attribute named exactly 'href', empty if it has none.  White space may
# be missing after a quoted value.  The tag must be closed by '>'.
ANCHOR_HREF_RE = (
    r"""(?is)<a(?=\s)(?:(?:\s++|(?<=["']))(?!href[\s=>/])[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?)*+"""
    r"""(?:\s++|(?<=["']))href(?=[\s=>/])(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+(?:[^>"']|"[^"]*+"|'[^']*+')*+>"""
)

# A character reference, or the text up to the next one.
REFERENCE_OR_TEXT_RE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|&|[^&]+"

# The standard named references, written as '&name;', with their characters.
NAMED_REFERENCES = {f"&{name}": char for name, char in html5.items() if name.endswith(";")}


def _lit(value: str) -> Column:
    return F.lit(value)


def decode_references(value: Column) -> Column:
    """Decode the character references in attribute text, each once, so ``&amp;lt;`` gives ``&lt;``.

    All numeric references of Unicode characters and the standard named ones are decoded; others
    stay as they are.  Text without ``&``, or with no reference but ``&amp;``, takes a short way.
    """
    return (
        F.when(~F.contains(value, _lit("&")), value)
        .when(~value.rlike("&(?!amp;)"), F.replace(value, _lit("&amp;"), _lit("&")))
        .otherwise(F.array_join(F.transform(F.regexp_extract_all(value, _lit(REFERENCE_OR_TEXT_RE), 0), _decoded), ""))
    )


def _decoded(part: Column) -> Column:
    named = F.from_json(_lit(json.dumps(NAMED_REFERENCES)), "map<string,string>")
    digits = F.regexp_extract(part, "^&#[xX]?([0-9a-fA-F]+);$", 1)
    code = F.conv(digits, 10, 10).cast("int")
    code = F.when(part.rlike("^&#[xX]"), F.conv(digits, 16, 10).cast("int")).otherwise(code)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    known = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        F.when(~part.rlike("^&.+;$"), part)
        .when(F.startswith(part, _lit("&#")), F.when(known, char).otherwise(part))
        .otherwise(F.coalesce(F.try_element_at(named, part), part))
    )


def unquote(value: Column) -> Column:
    """Remove one pair of matching outer quotes from an attribute value."""
    quoted = value.rlike(r"""(?s)^(".*"|'.*')$""")
    return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value)


def anchor_hrefs(html: Column) -> Column:
    """Array of the ``href`` values of all anchors in document order (NULL html gives NULL).

    One pass finds every anchor tag with an ``href`` and captures its raw value; values
    are then unquoted and decoded element by element.
    """
    markup = F.regexp_replace(html, NON_MARKUP_OR_TAG_RE, "$1 ")
    raw = F.regexp_extract_all(markup, _lit(ANCHOR_HREF_RE), 1)
    return F.transform(raw, lambda v: decode_references(unquote(v)))
