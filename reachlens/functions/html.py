"""HTML expressions built from regular expressions.

Profile pages are read with ``regexp_extract_all`` rather than a parser so the work
stays in the JVM.  Element patterns accept any attribute order and match one class
token among several (``gsc_a_h`` does not match ``gsc_a_hc``).
"""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_CODE = 0x10FFFF
# Character references at the start of a text: by number, by name with its semicolon, and by
# one of the older names that may stand without one (the longest that fits).
NUMBER = "^&#([0-9]+|[xX][0-9a-fA-F]+);?"
NAME = "^&([A-Za-z][A-Za-z0-9]*;)"
OLD_NAME = f"^&({'|'.join(sorted((name for name in html5 if not name.endswith(';')), reverse=True))})"
# Texts of the first numbers, some of which stand for other characters or none.
FIRST_CODES = [unescape(f"&#{code};") for code in range(0xA0)]
# All names with their texts in one string: as a map, the table would make plans very large.
_BEFORE, _BETWEEN = "\x01", "\x02"
NAMED = "".join(f"{_BEFORE}{name}{_BETWEEN}{text}" for name, text in html5.items()) + _BEFORE


def class_attr(cls: str) -> str:
    """Pattern of a quoted class attribute whose token list contains ``cls``."""
    quoted = [rf"{q}(?:[^{q}]*\s)?{cls}(?:\s[^{q}]*)?{q}" for q in ('"', "'")]
    return rf"\bclass\s*=\s*(?:{quoted[0]}|{quoted[1]})"


def element_pattern(tag: str, cls: str | None = None, elem_id: str | None = None) -> str:
    """Pattern capturing the inner HTML of ``<tag ...>`` with the given class or id."""
    attr = ""
    if cls is not None:
        attr = class_attr(cls)
    elif elem_id is not None:
        attr = rf'''\bid\s*=\s*(?:"{elem_id}"|'{elem_id}')'''
    if attr:
        opening = rf"<{tag}\b[^>]*{attr}[^>]*>"
    else:
        opening = rf"<{tag}\b[^>]*>"
    return rf"(?s){opening}(.*?)</{tag}\s*>"


def inner_html_all(html: Column, pattern: str) -> Column:
    """Inner HTML of every element the pattern matches, in document order."""
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def first_inner_html(html: Column, pattern: str) -> Column:
    """Inner HTML of the first match, null when there is none."""
    return F.get(inner_html_all(html, pattern), 0)


def strip_tags(fragment: Column) -> Column:
    """The text of a fragment, its character references still written out."""
    return F.regexp_replace(fragment, r"<[^>]*>", "")


def decode_references(texts: Column) -> Column:
    """Decode all character references in an array of texts the way browsers do, also without
    a semicolon where HTML allows that.

    Texts that belong together are decoded in one call, as every call carries the table of
    names.  ``texts`` is evaluated several times: give it a column of its own."""
    decode = lambda text: F.concat_ws("", F.transform(F.split(text, "(?=&)", -1), _decode_first))
    decoded = F.transform(texts, lambda text: F.when(text.contains("&"), decode(text)).otherwise(text))
    return F.when(F.exists(texts, lambda text: text.contains("&")), decoded).otherwise(texts)


def html_text(fragment: Column) -> Column:
    """Inner text: tags removed first, then character references decoded."""
    return F.get(decode_references(F.array(strip_tags(fragment))), 0)


def _named(name: Column) -> Column:
    """The text that a name stands for, null for unknown names."""
    at = F.position(F.concat(F.lit(_BEFORE), name, F.lit(_BETWEEN)), F.lit(NAMED))
    text = F.substring_index(F.substring(F.lit(NAMED), at + F.length(name) + 2, F.lit(9)), _BEFORE, 1)
    return F.when((name != "") & (at > 0), text)


def _decode_first(part: Column) -> Column:
    """Decode the character reference that a text starts with, if it is one."""
    digits = F.regexp_extract(part, NUMBER, 1)
    number = F.when(digits.rlike("^[xX]"), F.conv(F.substring(digits, 2, 16), 16, 10)).otherwise(digits)
    number = F.coalesce(number.try_cast("decimal(20,0)"), F.lit(LAST_CODE + 1)).cast("decimal(20,0)")
    code = F.least(number, F.lit(LAST_CODE + 1)).cast("int")
    no_character = code.between(0xFDD0, 0xFDEF) | (code.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
    numbered = (
        F.when(code < len(FIRST_CODES), F.get(F.split(F.lit(_BEFORE.join(FIRST_CODES)), _BEFORE), code))
        .when((code > LAST_CODE) | code.between(0xD800, 0xDFFF), "\ufffd")
        .when(no_character, "")
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    )
    name = F.regexp_extract(part, NAME, 1)
    old_name = F.regexp_extract(part, OLD_NAME, 1)
    rest = lambda name: F.substring(part, F.length(name) + 2, F.length(part))
    by_name = F.coalesce(F.concat(_named(name), rest(name)), F.concat(_named(old_name), rest(old_name)), part)
    return F.when(digits != "", F.concat(numbered, F.regexp_replace(part, NUMBER, ""))).otherwise(by_name)
