"""Names and codes of the four news categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

# Category names, indexed by code (0 to 3).
CATEGORY_NAMES = ("World", "Sports", "Business", "Sci/Tech")
UNKNOWN_CATEGORY = "Unknown"
N_CLASSES = len(CATEGORY_NAMES)


def is_valid_category(code: Column) -> Column:
    """Check whether a category code is valid. A null code yields false, not null."""
    return code.isNotNull() & code.between(0, N_CLASSES - 1)


def category_map() -> Column:
    """Build a map column from category code to name."""
    return create_map(
        *(lit(item) for entry in enumerate(CATEGORY_NAMES) for item in entry)
    )


def category_name(code: Column) -> Column:
    """Look up the category name for a code, defaulting to ``Unknown``."""
    return coalesce(try_element_at(category_map(), code), lit(UNKNOWN_CATEGORY))


def category_code(name: str) -> int | None:
    """Return the code for a category name, or None if the name is unknown."""
    return CATEGORY_NAMES.index(name) if name in CATEGORY_NAMES else None
