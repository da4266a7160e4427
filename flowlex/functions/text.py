"""Tokenizer expressions.

Tokens are made in a fixed order: delete punctuation, replace separators by a
space, lower-case, split at every single space, drop blank tokens. Deletion
comes first, so ``buzz-kill`` becomes ``buzzkill`` and ``&gt;`` becomes ``gt``.

Two modes exist. ``text`` works on decoded text. ``compat`` works on raw,
undecoded JSON string content, as cut out by marker search: the
two-character escapes backslash-n and backslash-r count as separators, and
any other escape leaves its letter glued to the next word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before splitting: - + ` . ~ @ $ # & % ; = * ^ ! ' : ( ) , ? { } [ ]
DELETE_PATTERN = r"[-+`.~@$#&%;=*^!':(),?{}\[\]]"
# Decoded text: _ \ / " tab, line feed and carriage return become a space.
TEXT_SEPARATORS = r'[_\\/"\t\n\r]'
# Raw text: a backslash followed by n or r, then any remaining _ \ / or " become a space.
COMPAT_SEPARATORS = r'\\[nr]|[_\\/"]'
# A token is kept when it holds a character above U+0020 (Java's trim would not empty it).
NON_BLANK = r"[^\x00-\x20]"

MODES = ("text", "compat")


def clean_text(text: Column, mode: str = "text") -> Column:
    """Apply the deletion, separator and lower-casing steps to one text column."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "compat":
        # Raw text never holds a real line break within one line; treat any as a space.
        text = F.regexp_replace(text, r"[\n\r]", " ")
    text = F.regexp_replace(text, DELETE_PATTERN, "")
    text = F.regexp_replace(text, COMPAT_SEPARATORS if mode == "compat" else TEXT_SEPARATORS, " ")
    return F.lower(text)


def token_array(text: Column, mode: str = "text") -> Column:
    """The kept tokens of one text, in order; NULL text gives NULL."""
    parts = F.split(clean_text(text, mode), " ", -1)
    return F.filter(parts, lambda t: t.rlike(NON_BLANK))
