"""Normalization of short codes such as status, line of business and state."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_code(code: Column) -> Column:
    """Trim the code and uppercase its ASCII letters, returning null if the result is empty.

    Non-ASCII letters are unchanged because full Unicode uppercasing could make distinct codes collide.
    """
    return F.nullif(
        F.translate(F.trim(code), ascii_lowercase, ascii_uppercase), F.lit("")
    )
