"""Unicode-aware text expressions that handle all scripts and whitespace characters consistently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffmatch.schema import DECLARATION_TEXT_COLUMNS

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex classes for the same whitespace set and for word characters. Java's \s and \w are ASCII-only, and their
# Unicode modes differ from these sets: \w includes combining marks and excludes superscript digits.
SPACE_CHARACTERS = r"\p{Z}\t-\r\x1c-\x1f\x85"
SPACE = f"[{SPACE_CHARACTERS}]"
NON_SPACE = f"[^{SPACE_CHARACTERS}]"
DIGIT = r"\p{Nd}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_START = f"(?<!{WORD_CHARACTER})"
WORD_END = f"(?!{WORD_CHARACTER})"


def or_empty(value: Column | str) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(value: Column | str) -> Column:
    """Return whether the value is null, empty or whitespace-only."""
    return ~or_empty(value).rlike(NON_SPACE)


def join_fields(fields: Sequence[Column | str]) -> Column:
    """Concatenate fields with single spaces. Nulls become empty strings, so their separators are preserved."""
    return F.concat_ws(" ", *map(or_empty, fields))


def search_text(fields: Sequence[Column | str]) -> Column:
    """Build the ranker input text by concatenating the fields and trimming the result."""
    return strip(join_fields(fields))


def declaration_text() -> Column:
    """Build a declaration's search text from the goods name followed by the goods details."""
    return search_text(DECLARATION_TEXT_COLUMNS)


def normalize_text(value: Column | str) -> Column:
    """Normalize text for audits: lowercase, map ``ё`` to ``е``, collapse whitespace. Not used by rankers."""
    normalized = F.replace(F.lower(or_empty(value)), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(normalized, f"{SPACE}+", " "))


def words(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}{{2,}}"), 0)


def whitespace_tokens(text: Column) -> Column:
    """Extract lowercase whitespace-delimited tokens in order, preserving punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{NON_SPACE}+"), 0)


def whitespace_token_count(text: Column) -> Column:
    """Count whitespace-delimited tokens."""
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+"))
