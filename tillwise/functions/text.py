"""Column expressions for normalizing text and formatting keys and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    initcap,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    substr,
    substring,
    substring_index,
    trim,
)

from tillwise.functions.columns import ColumnOrName

# Stored for customers who did not provide an email address.
PLACEHOLDER_EMAIL = "none@shop.example"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_email(email: ColumnOrName) -> Column:
    """Apply ``normalize_text`` to an email, returning null if it is blank or the placeholder."""
    return nullif(normalize_text(email), lit(PLACEHOLDER_EMAIL))


def format_key(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number to ``width`` digits and add a prefix. Longer numbers are not truncated."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))


def product_label(name: ColumnOrName, sub_category: ColumnOrName) -> Column:
    """Concatenate the name's capitalised first word and the sub-category minus one trailing ``s``.

    The first character uses full title-case mapping, so a sharp s becomes "Ss".
    Return null if either input is null or the name is blank.
    """
    first_word = nullif(substring_index(ltrim(name), " ", 1), lit(""))
    return concat(
        initcap(substring(first_word, 1, 1)),
        lower(substr(first_word, lit(2))),
        lit(" "),
        regexp_replace(sub_category, r"s\z", ""),
    )
