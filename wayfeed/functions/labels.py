"""Columns derived from a disruption's severity, location and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wayfeed.schemas import SEVERITIES


def severity_score(severity: str = "severity", unrated: int | None = None) -> Column:
    """Map Minimal to 1, Moderate to 2 and Serious to 3 by exact match, and any other value to ``unrated``."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {score}" for score, label in enumerate(SEVERITIES, 1)
    )
    return expr(
        f"CASE {severity} {when_clauses} ELSE {'NULL' if unrated is None else unrated} END"
    )


def normalise_label(label: str) -> Column:
    """Trim and lowercase a label so that models treat its variants as one category."""
    return expr(f"lower(trim({label}))")


def corridor_name(location: str = "location") -> Column:
    """Extract the leading road code from a location, e.g. ``A12`` from ``[A12] HIGH STREET``."""
    return expr(rf"nullif(regexp_extract({location}, r'^\[([^\]]+)\]', 1), '')")


def extract_boroughs(location: str = "location") -> Column:
    """Extract an array of the distinct borough names in a location's trailing parentheses."""
    boroughs_csv = rf"regexp_extract({location}, r'\(([^()]*+)\) *+\z', 1)"
    return expr(
        f"array_distinct(array_remove(transform(split({boroughs_csv}, ','), name -> trim(name)), ''))"
    )


def distinct_words(text: str) -> Column:
    """Return the distinct alphanumeric tokens in the text, lowercased and sorted."""
    tokens = rf"regexp_extract_all({text}, r'[\p{{L}}\p{{Nd}}]+', 0)"
    return expr(f"sort_array(array_distinct(transform({tokens}, word -> lower(word))))")
