"""Text checks on rule expressions that the SQL analyser cannot make.

Rules were written for a dialect where ``||`` and ``&&`` are logical operators; in
Spark SQL ``||`` concatenates, so such a rule can analyse and silently give wrong
verdicts. These checks run on the driver over the distinct rule texts only.
"""

from __future__ import annotations

_QUOTES = {"'", '"', "`"}
_OPERATORS = ("||", "&&")


def is_blank(text: str) -> bool:
    return text.strip() == ""


def operator_outside_quotes(text: str) -> str | None:
    """Return the first ``||`` or ``&&`` that is not inside a quoted string, else None.

    Single, double and back quotes delimit; a backslash escapes the next character
    inside quotes, and a doubled quote simply closes and reopens the string.
    """
    quote = None
    i = 0
    while i < len(text):
        ch = text[i]
        if quote is not None:
            if ch == "\\" and quote != "`":
                i += 2
                continue
            if ch == quote:
                quote = None
        elif ch in _QUOTES:
            quote = ch
        elif text.startswith(_OPERATORS, i):
            return text[i:i + 2]
        i += 1
    return None
