"""Whitespace trimming and null placeholder detection.

Nearly all values start and end with visible ASCII and are therefore already clean. Checking for that
first makes cleaning several times faster than running a regex on every value.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import NULL_PLACEHOLDERS

# With the U flag, \s matches any character with the Unicode White_Space property, which excludes zero-width spaces.
_LEADING_SPACE_PATTERN = r"(?sU)^\s*+"
_CONTENT_PATTERN = r"(.*\S|)"


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col(quoted(name))


def literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a string column."""
    return clean_text(name, placeholders=())


def is_blank_sql(name: str) -> str:
    """Return a SQL predicate that is true when the string column is empty or only whitespace."""
    column_sql = quoted(name)
    blank_pattern = literal(_LEADING_SPACE_PATTERN + r"\z")
    return f"NOT ({_starts_with_visible_ascii(column_sql)}) AND {column_sql} RLIKE {blank_pattern}"


def clean_text(name: str, placeholders: Sequence[str] = NULL_PLACEHOLDERS) -> Column:
    """Trim a string column and replace placeholder values (case-insensitive) with null."""
    column_sql = quoted(name)
    first_chars = sorted(
        {
            to_case(word[0])
            for word in placeholders
            if word
            for to_case in (str.lower, str.upper)
        }
    )
    prefix_checks = [
        f"NOT startswith({column_sql}, {literal(char)})" for char in first_chars
    ]
    is_clean = " AND ".join(
        [
            _starts_with_visible_ascii(column_sql),
            *prefix_checks,
            _ends_with_visible_ascii(column_sql),
        ]
    )
    placeholder_lookahead = (
        rf"(?!(?i:{'|'.join(map(re.escape, placeholders))})\s*\z)"
        if placeholders
        else ""
    )
    pattern = literal(_LEADING_SPACE_PATTERN + placeholder_lookahead + _CONTENT_PATTERN)
    return F.expr(
        f"if({is_clean}, {column_sql}, get(regexp_extract_all({column_sql}, {pattern}), 0))"
    )


def _starts_with_visible_ascii(text: str) -> str:
    return f"{text} >= '!' AND {text} < '~'"


def _ends_with_visible_ascii(text: str) -> str:
    return f"substr(binary({text}), -1) BETWEEN X'21' AND X'7E'"
