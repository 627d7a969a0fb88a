"""Chat template: each turn is ``<turn>``, the role, a newline, the text, ``</turn>`` and a newline.

Escaping prevents a role or text from injecting a turn delimiter or special token. The ``<`` of
these control strings becomes ``&lt;``, a newline in a role becomes ``&#10;``, and an ``&`` that
would be parsed as an escape sequence becomes ``&amp;``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<turn>"
TURN_END = "</turn>\n"


def turn_header(role: Column) -> Column:
    """Build a turn's header: the start delimiter, the escaped role and a newline."""
    escaped_role = F.replace(escape(role), F.lit("\n"), F.lit("&#10;"))
    return F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"))


def escape(text: Column) -> Column:
    """Escape control strings and existing escape sequences, leaving other text unchanged."""
    amp_escaped = F.regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;")
    return F.regexp_replace(amp_escaped, r"<(?=/?turn>|\|)", "&lt;")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    for escaped, plain in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_START), ""), parse_turn)
