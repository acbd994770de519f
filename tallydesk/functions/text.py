"""Helpers for cleaning, normalizing and concatenating strings."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    translate,
    when,
)


def normalize_provider_name(name: Column | str) -> Column:
    """Lowercase a provider name for case-insensitive comparison. Whitespace is preserved."""
    return lower(name)


def slug(name: Column | str) -> Column:
    """Convert a name to the site's URL slug: lowercase, with spaces replaced by hyphens."""
    return lower(translate(name, " ", "-"))


def clean_serialized(value: Column | str) -> Column:
    """Flatten a YAML-like field value into a single readable line.

    Strips document markers, replaces newlines with ``"; "`` and then removes each ``';`` (a closing
    quote and its separator). The value is not parsed, so arbitrary editor input passes through.
    """
    without_markers = regexp_replace(value, "--- ?", "")
    single_line = replace(without_markers, lit("\n"), lit("; "))
    return replace(single_line, lit("';"))


def whole_number(text: Column) -> Column:
    """Parse text as ``bigint``, or return null. Accepts surrounding spaces and leading zeros, but not ``12.0``."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def concat_distinct_names(name: Column | str, separator: str) -> Column:
    """Aggregate distinct non-null names into a delimited string in code point order, or null if there are none.

    Intended for low-cardinality columns, such as author or field names.
    """
    names = sort_array(collect_set(name))
    return when(size(names) > 0, array_join(names, separator))


def yes_or_no(condition: Column) -> Column:
    """Return ``'yes'`` if the condition is true and ``'no'`` if it is false or null."""
    return when(condition, "yes").otherwise("no")


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> Iterator[str]:
    """Yield column names, appending underscores until each is unique. Comparison is case-insensitive, as in Spark."""
    seen = {name.lower() for name in reserved_names}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name
