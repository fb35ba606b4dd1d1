"""Text normalisation for city and state columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping the ends of a text:
# the same set as Python's str.isspace(), written as a Java regex class.
# ASCII controls \t \n \v \f \r, the file/group/record/unit separators
# \x1c-\x1f, space, NEL, no-break space, ogham space, the general
# punctuation spaces U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_ENDS = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind.

    Inner spaces, accents and Unicode composition are left untouched.
    """
    return F.regexp_replace(col, _ENDS, "")


def normalize_city(col: Column) -> Column:
    """Lower-case a city name, then strip white space from both ends."""
    return strip_space(F.lower(col))


def upper_state(col: Column) -> Column:
    """Upper-case a state code without trimming (' sp' becomes ' SP')."""
    return F.upper(col)
