"""HTML evidence as Spark SQL expressions.

Pages are read without building a DOM.  One left-to-right regex scan splits a
body into the tokens detection needs -- whole ``<script>`` elements and the
start tags of ``<a>``, ``<form>``, ``<div>`` and ``<meta>`` -- while skipping,
in the same pass, the places where a tag-like text is not a tag: comments,
the content of raw-text elements (style, title, textarea, iframe, xmp,
noembed, noframes) and the content of scripts.  Every other start tag is
consumed whole, so a ``>`` or ``<a`` inside a quoted attribute value never
starts a token.

All of it runs in the JVM as built-in expressions (``regexp_extract_all``,
``filter``, ``transform``), so extraction is a narrow projection that shares a
stage with the scan and the detection that follows.  The patterns use
possessive quantifiers so that a 100 KB attribute or inline script cannot make
the Java regex engine recurse deeply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is text, never markup.
RAW_TEXT_ELEMENTS = ("style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")

# The attribute part of a start tag: runs of characters other than '>' and
# '=', or '=' followed by an optional quoted value (which may hold '>').
ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Token scan.  Group 1 holds a kept token (a script element or a wanted start
# tag); comments, raw-text elements and other start tags match outside it and
# come back as empty strings.  The leading look-ahead lets every position that
# does not hold '<' fail after one comparison.
TOKEN_PATTERN = (
    "(?is)(?=<)(?:"
    + r"<!--.*?(?:-->|\z)"
    + "".join(rf"|<{tag}[\s/>].*?(?:</{tag}|\z)" for tag in RAW_TEXT_ELEMENTS)
    + rf"|(<script(?:[\s/]{ATTRS})?>.*?(?:</script[^>]*>|\z)"
    + rf"|<(?:a|form|div|meta)[\s/]{ATTRS}>)"
    + rf"|<[a-z]{ATTRS}(?:>|\z)"
    + ")"
)

# The start tag at the head of a (lower-cased) token.
START_TAG_PATTERN = rf"(?s)^<[a-z]+(?:[\s/]{ATTRS})?>"

# One attribute: name (group 1) and its raw, possibly quoted value (group 2).
ATTR_PATTERN = r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?"""

_UNQUOTE_PATTERN = r"""(?s)^(["'])(.*)\1$"""


def html_tokens(body: Column) -> Column:
    """Lower-cased kept tokens of a body, in document order.

    Each token is a struct ``(kind, text, names, values)``: the tag name, the
    lower-cased token text (a whole script element or a start tag), and the
    attribute names and unquoted values of its start tag, aligned by position.
    """
    raw = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(TOKEN_PATTERN), 1)
    lowered = F.transform(F.filter(raw, lambda t: t != ""), lambda t: F.lower(t))

    def parse(t: Column) -> Column:
        # Only a script token carries more than its start tag.
        start = F.when(t.startswith("<script"), F.regexp_extract(t, START_TAG_PATTERN, 0)).otherwise(t)
        return F.struct(
            F.regexp_extract(t, r"^<([a-z]+)", 1).alias("kind"),
            t.alias("text"),
            F.regexp_extract_all(start, F.lit(ATTR_PATTERN), 1).alias("names"),
            F.transform(
                F.regexp_extract_all(start, F.lit(ATTR_PATTERN), 2),
                lambda v: F.regexp_replace(v, _UNQUOTE_PATTERN, "$2"),
            ).alias("values"),
        )

    return F.transform(lowered, parse)


#: HTML 5 names of ASCII characters, which the JVM's HTML 4 table lacks.
_ASCII_NAMES = {
    "apos": "'", "period": ".", "sol": "/", "colon": ":", "quest": "?", "equals": "=", "num": "#", "lowbar": "_", "commat": "@",
    "percnt": "%", "plus": "+", "excl": "!", "semi": ";", "comma": ",", "lpar": "(", "rpar": ")", "ast": "*", "dollar": "$",
}


def decode_entities(value: Column) -> Column:
    """Decode character references (``&#46;``, ``&amp;``) in an attribute value.

    Only values holding ``&`` call the JVM's HTML4 unescaper; ASCII names that
    HTML 5 added are decoded first, and a numeric reference may lack its
    semicolon.  The result is lower-cased again because a reference can name
    an upper-case letter.
    """
    ended = F.regexp_replace(value, r"&#(x[0-9a-f]++|[0-9]++)(?!;)", "&#$1;")
    for name, character in _ASCII_NAMES.items():
        ended = F.replace(ended, F.lit(f"&{name};"), F.lit(character))
    return F.when(
        F.instr(value, "&") > 0,
        F.lower(
            F.call_function(
                "reflect",
                F.lit("org.apache.commons.text.StringEscapeUtils"),
                F.lit("unescapeHtml4"),
                ended,
            )
        ),
    ).otherwise(value)


def has_attr(token: Column, name: str) -> Column:
    return F.array_position(token["names"], F.lit(name)) > 0


def attr(token: Column, name: str) -> Column:
    """Decoded value of the first attribute called ``name``; null when absent."""
    idx = F.array_position(token["names"], F.lit(name)).cast("int")
    return decode_entities(F.when(idx > 0, F.element_at(token["values"], idx)))


def _of_kind(tokens: Column, kind: str) -> Column:
    return F.filter(tokens, lambda t: t["kind"] == kind)


def _non_empty(values: Column) -> Column:
    return F.filter(values, lambda v: v.isNotNull() & (v != ""))


def links(tokens: Column) -> Column:
    """Non-empty ``<a href>`` values, then non-empty ``<form action>`` values."""
    hrefs = F.transform(_of_kind(tokens, "a"), lambda t: attr(t, "href"))
    actions = F.transform(_of_kind(tokens, "form"), lambda t: attr(t, "action"))
    return F.concat(_non_empty(hrefs), _non_empty(actions))


def div_ids(tokens: Column) -> Column:
    """Lower-cased id of every ``<div>`` that has one (an empty id included)."""
    divs = F.filter(tokens, lambda t: (t["kind"] == "div") & has_attr(t, "id"))
    return F.transform(divs, lambda t: attr(t, "id"))


def scripts(tokens: Column) -> Column:
    """Lower-cased source text of every script element, start tag included."""
    return F.transform(_of_kind(tokens, "script"), lambda t: t["text"])


def script_srcs(tokens: Column) -> Column:
    """Per script element (document order), its non-empty ``src`` or null."""
    return F.transform(
        _of_kind(tokens, "script"),
        lambda t: F.when(attr(t, "src") != "", attr(t, "src")),
    )


def script_attr_values(tokens: Column) -> Column:
    """Per script element, the decoded attribute values of its start tag."""
    return F.transform(
        _of_kind(tokens, "script"),
        lambda t: F.transform(
            F.slice(t["values"], 2, F.size(t["values"])),
            decode_entities,
        ),
    )


def generator(tokens: Column) -> Column:
    """Content of the first ``<meta name=generator>`` having one, else ''."""
    metas = F.filter(
        tokens,
        lambda t: (t["kind"] == "meta")
        & (attr(t, "name") == "generator")
        & has_attr(t, "content"),
    )
    return F.coalesce(F.get(F.transform(metas, lambda t: attr(t, "content")), 0), F.lit(""))


def visible_text(body: Column) -> Column:
    """Body text with comments, scripts, raw-text elements and tags removed."""
    raw_text = "|".join(("script",) + RAW_TEXT_ELEMENTS)
    # One pass from left to right: what looks like markup inside a quoted
    # attribute value is part of its tag.
    return F.regexp_replace(
        F.coalesce(body, F.lit("")),
        rf"(?is)<!--.*?(?:-->|\z)|<({raw_text})(?:[\s/]{ATTRS})?>.*?(?:</\1[^>]*>|\z)|</?[a-z!?/]{ATTRS}(?:>|\z)",
        " ",
    )
