"""Text cleaning expressions.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: ASCII spaces and controls (tab, line feed,
# vertical tab, form feed, carriage return), the separators U+001C to U+001F, and
# the Unicode spaces (next line, no-break space, ogham mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, math space, ideographic space).
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Removes leading and trailing white space; inner text and case are kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_empty(c: str | Column) -> Column:
    return F.when(_col(c) != F.lit(""), _col(c))


def clean_text(c: str | Column) -> Column:
    """Strips white space and turns text that is then empty into null."""
    return null_if_empty(strip_text(c))


def title_case(c: str | Column) -> Column:
    """Upper-cases the first letter of every run of letters and lower-cases the rest.

    'aix-en-PROVENCE' -> 'Aix-En-Provence'; 'côte d'ivoire' -> 'Côte D'Ivoire'.
    Spark's ``initcap`` alone only splits on spaces, so the value is cut into letter
    and non-letter runs first and each run is capitalised.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def drop_accents(text: str) -> str:
    """Python-side helper for building column names: 'Dépôt' -> 'Depot'."""
    import unicodedata

    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


# The same rules written for DuckDB, used by the reference SQL of the queries.
SQL_WHITESPACE_CLASS = (r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WHITESPACE_CLASS}+|{SQL_WHITESPACE_CLASS}+$', '', 'g')"


def sql_clean(expr: str) -> str:
    return f"nullif({sql_strip(expr)}, '')"


def sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")
