"""Text expressions shared by cleaning, rendering and tokenising.

White space here means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return.  Unicode spaces such as the no-break space
are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one ASCII white-space character.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
ASCII_SPACE_RUN = ASCII_SPACE_CLASS + "+"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: str | Column) -> Column:
    """Replace every run of ASCII white space with one space; nothing is trimmed."""
    return F.regexp_replace(as_col(c).cast("string"), ASCII_SPACE_RUN, " ")


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(as_col(c).cast("string"))


def words(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order; NULL stays NULL."""
    return F.filter(F.split(as_col(c), ASCII_SPACE_RUN), lambda w: w != "")


def word_count(c: str | Column) -> Column:
    """Number of words; NULL for NULL text."""
    col = as_col(c)
    return F.when(col.isNotNull(), F.size(words(col)))


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(as_col(c).cast("string"), F.lit(""))
