"""Text normalisation for product names and country spellings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_description(text: Column) -> Column:
    """Trim white space, collapse inner runs to one space and upper-case."""
    return F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def country_spelling(text: Column) -> Column:
    """A country as typed, with outer white space trimmed and inner runs collapsed to one space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
