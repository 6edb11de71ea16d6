"""Text rules as native column expressions: markdown chunking and answer clean-up.

Regular expressions run in the JVM with ``(?d)`` so that only ``\\n`` ends a line
and ``.`` stops only there, and with an explicit white-space class equal to
Python's ``str.isspace``; line-by-line rules use ``split`` → ``transform`` →
``array_join`` instead of a Python loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import WS_CLASS, strip_ws

# Start of a markdown header: 1 to 6 '#' at a line start, then white space.
HEADER_START = f"^#{{1,6}}{WS_CLASS}"
# One chunk: a header line (its white space may cross line breaks) or the start of
# the text, then everything up to the next header start or the end of the text.
CHUNK_PATTERN = f"(?md)(?:^#{{1,6}}{WS_CLASS}+.*|\\A)[\\s\\S]*?(?=^#{{1,6}}{WS_CLASS}|\\z)"

BULLET = "• "


def markdown_chunks(text: Column) -> Column:
    """Split text at markdown headers, each header kept with its section.

    Chunks are stripped and empty ones dropped; text with no header is one chunk,
    even when empty. No size cap and no overlap.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), 0), strip_ws)
    has_header = text.rlike(f"(?md){HEADER_START}")
    return F.when(has_header, F.filter(pieces, lambda x: x != "")).otherwise(F.array(strip_ws(text)))


def remove_markers(text: Column) -> Column:
    """Delete every ``#``, ``*`` and ``_``."""
    return F.translate(text, "#*_", "")


def _join_bullets(line: Column, keep_break) -> Column:
    """Re-join ``line`` split at ``• ``, breaking before a bullet when ``keep_break(previous piece)``."""
    parts = F.split(line, BULLET)
    rebuilt = F.transform(parts, lambda x, i: F.when(i == 0, x).otherwise(
        F.concat(F.when(keep_break(F.try_element_at(parts, i)), F.lit("\n" + BULLET)).otherwise(F.lit(BULLET)), x)))
    return F.array_join(rebuilt, "")


def _tail(text: Column) -> Column:
    """Shared final steps: break before any bullet after text, collapse blank runs, strip."""
    text = F.regexp_replace(text, "([^\\n])• ", "$1\n• ")
    return text


def to_plain_text(text: Column) -> Column:
    """Assistant answer → plain display text (lead-ins, tags, emphasis and citations removed)."""
    t = F.regexp_replace(text, "(?d)^Here's the (CEO )?information.*?:", "")
    t = F.regexp_replace(t, "^Based on the provided search results:?", "")
    t = F.regexp_replace(t, "(?d)^Here are the.*?:", "")
    t = F.regexp_replace(t, "<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&quot;", '"')):
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.regexp_replace(t, "(?d)\\*\\*(.*?)\\*\\*", "$1")
    t = F.regexp_replace(t, "(?d)\\*(.*?)\\*", "$1")
    t = F.regexp_replace(t, f"{WS_CLASS}*\\(Result #\\p{{Nd}}+\\)", "")
    t = F.regexp_replace(t, f"{WS_CLASS}*\\(Source \\p{{Nd}}+\\)", "")

    def line_rule(raw: Column) -> Column:
        s = strip_ws(raw)
        mid_bullet = s.contains(BULLET) & ~s.startswith(BULLET)
        return F.when(mid_bullet, _join_bullets(s, lambda prev: prev != "")) \
            .when(s.startswith("* ") | s.startswith("- "), F.concat(F.lit(BULLET), F.substring(s, 3, 1 << 30))) \
            .otherwise(s)

    t = F.array_join(F.transform(F.split(t, "\n"), line_rule), "\n")
    t = _tail(t)
    t = F.regexp_replace(t, f"•{WS_CLASS}*", BULLET)
    t = F.regexp_replace(t, "\\n{3,}", "\n\n")
    return strip_ws(t)


# Lead-ins removed by the second clean-up, compared ignoring case, in this order.
ANSWER_LEAD_INS = (
    "Based on the provided search results:",
    "Based on the search results provided:",
    "Here's the information from the search results:",
    "According to the search results:",
    "Here's what I found in the search results:",
    "From the search results:",
    ", here's the information about",
    ", here's what is known about",
    "The search results indicate that",
    "The information available from the search results shows",
)


def clean_answer(text: Column) -> Column:
    """Second answer clean-up: strip, drop known lead-ins, remove citations, normalise bullets."""
    # Removing each lead-in in turn (then stripping) is one anchored pattern of
    # optional groups in the same order.
    lead_ins = "".join(f"(?:(?i:\\Q{intro}\\E){WS_CLASS}*)?" for intro in ANSWER_LEAD_INS)
    t = F.regexp_replace(strip_ws(text), "^" + lead_ins, "")
    t = F.regexp_replace(t, "\\(Result #\\p{Nd}+\\)", "")
    t = F.regexp_replace(t, "\\(Source \\p{Nd}+\\)", "")

    def line_rule(raw: Column) -> Column:
        s = strip_ws(raw)
        s = F.when(s.startswith("*") | s.startswith("-"),
                   F.concat(F.lit(BULLET), strip_ws(F.substring(s, 2, 1 << 30)))).otherwise(s)
        mid_bullet = s.contains(BULLET) & ~s.startswith(BULLET)
        return F.when(mid_bullet, _join_bullets(s, lambda prev: strip_ws(prev) != "")).otherwise(s)

    t = F.array_join(F.transform(F.split(t, "\n"), line_rule), "\n")
    t = _tail(t)
    t = F.regexp_replace(t, "\\n{3,}", "\n\n")
    return strip_ws(t)
