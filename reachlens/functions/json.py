"""JSON body expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one well-formed JSON object.

    The parser stops at the end of the first value, so the text is read as the content of a
    list, which must turn out to have this one element; it must also end with the object's
    brace.  Single quotes, raw line breaks in strings and numbers such as
    NaN are errors."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", strict)
    one = (F.size(items) == 1) & F.get(items, 0).isNotNull()
    return F.coalesce(one & F.rtrim(F.translate(body, "\t\r\n", "   ")).endswith("}"), F.lit(False))
