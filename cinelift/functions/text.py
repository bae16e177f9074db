"""Column expressions over titles, queries and free text.

All of these run inside the JVM as native Spark expressions, so they stay in whole-stage
code generation (the higher-order array functions are interpreted but still JVM-side).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string. (?U) widens \s to every Unicode white space
# character, no-break space included; \z is the very end (Java's $ would stop before a final
# newline).
EDGE_SPACE = r"(?U)^\s+|\s+\z"

# Characters a title keeps when it is cleaned for indexing: ASCII letters, digits and space.
NOT_TITLE_CHAR = r"[^a-zA-Z0-9 ]"

# An index token: a maximal run of two or more lower-case ASCII letters or digits.
TOKEN = r"[a-z0-9]{2,}"

# A display title drops a final "(YYYY)" and the white space right before it.
YEAR_SUFFIX = r"(?U)\s*\([0-9]{4}\)\z"

# The genre value the catalogue uses for "no genre".
NO_GENRES = "(no genres listed)"
UNCATEGORIZED = "Uncategorized"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def too_short(c: Column | str, min_chars: int = 3) -> Column:
    """True when the text is null or has fewer than min_chars code points after stripping."""
    s = strip_ws(c)
    return s.isNull() | (F.length(s) < min_chars)


def clean_title(c: Column | str) -> Column:
    """Delete (not replace) every character but ASCII letters, digits and space.

    A null title cleans to the empty string, so it still counts as a catalogue row.
    """
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), NOT_TITLE_CHAR, "")


def tokens(c: Column | str) -> Column:
    """Index tokens of a text: lower-cased runs of 2+ letters or digits after cleaning.

    Cleaning comes first, so "Night-Owl" is the single token "nightowl" and one-character
    pieces such as a sequel's "2" vanish before word pairs form.
    """
    return F.regexp_extract_all(F.lower(clean_title(c)), F.lit(TOKEN), 0)


def terms_of(toks: Column) -> Column:
    """Tokens followed by every adjacent token pair joined by one space, in order."""
    # Not by position: toks would be computed again for every token of a long text.
    following = F.slice(toks, F.lit(2), F.greatest(F.size(toks), F.lit(0)))
    pairs = F.zip_with(toks, following, lambda t, u: F.concat(t, F.lit(" "), u))
    return F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))


def terms(c: Column | str) -> Column:
    """Unigram and bigram terms of a text, as the title index uses them."""
    return terms_of(tokens(c))


def display_title(c: Column | str) -> Column:
    """Title without a final "(YYYY)"; a trailing space after the ")" keeps the title as is."""
    return F.regexp_replace(_col(c), YEAR_SUFFIX, "")


def genre_tags(c: Column | str) -> Column:
    """Genre tags for a movie card: the pipe-split genres, or ["Uncategorized"]."""
    g = _col(c)
    return F.when(
        g.isNull() | (g == "") | (g == NO_GENRES), F.array(F.lit(UNCATEGORIZED))
    ).otherwise(F.split(g, r"\|", -1))
