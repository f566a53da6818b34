"""Column expressions for free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.timeparts import strip_space

# Label text read as true or false (compared after stripping and lower-casing).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def parse_flag(text: Column) -> Column:
    """Boolean from label text; anything unrecognised or NULL gives NULL."""
    word = F.lower(strip_space(text))
    return (F.when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False)))


def address_parts(address: Column) -> Column:
    return F.split(address, ",", -1)


def address_city(address: Column) -> Column:
    """Second comma part, stripped; NULL for one-part or NULL addresses."""
    return strip_space(F.get(address_parts(address), 1))


def address_country(address: Column) -> Column:
    """Last comma part, stripped (the whole address when it has one part)."""
    return strip_space(F.try_element_at(address_parts(address), F.lit(-1)))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)
