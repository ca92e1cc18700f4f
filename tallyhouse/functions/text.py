"""String cleaning and null normalisation expressions."""

from tallyhouse.functions.expressions import literal, is_in

# Placeholder strings that the exporter writes for missing values.
SENTINELS = ("NaN", "nan", "NaT")

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def null_if_sentinel(text: str) -> str:
    """Return ``text``, or null if it exactly matches a missing-value sentinel."""
    return f"IF({is_in(text, SENTINELS)}, NULL, {text})"


def null_if_nan(number: str) -> str:
    """Replace a floating-point NaN with null."""
    return f"nanvl({number}, NULL)"


def strip_whitespace(text: str) -> str:
    """Strip all leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def null_if_blank(text: str) -> str:
    """Trim ``text``, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate first and last name, skipping nulls. Return null if both are null or blank."""
    return null_if_blank(f"concat_ws(' ', {first_name}, {last_name})")
