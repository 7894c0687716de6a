"""Text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    octet_length,
    translate,
    trim,
    upper,
    when,
)


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving all other characters unchanged.

    `upper` follows Unicode and would merge codes such as `maß` and `MASS`, so it is only used as
    the fast path for pure ASCII text.
    """
    trimmed = trim(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper(trimmed)).otherwise(
        translate(trimmed, ascii_lowercase, ascii_uppercase)
    )


def is_product_number(code_col: str) -> Column:
    """Check whether a normalized code is five or more digits, then at most two variant letters."""
    return col(code_col).rlike(r"\A[0-9]{5,}[A-Z]{0,2}\z")
