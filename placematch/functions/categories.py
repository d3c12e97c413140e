"""Map source-specific categories to a canonical taxonomy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, substring_index

from placematch.functions.text import clean, empty_to_null

# Canonical categories in order of precedence, each with the substrings that match it.
CATEGORY_KEYWORDS = {
    "restaurant": "restaurant food eatery diner bistro",
    "cafe": "cafe coffee",
    "bar": "bar pub tavern",
    "bank": "bank atm",
    "hotel": "hotel motel hostel inn",
    "store": "store shop retail convenience market grocery",
    "school": "school college university academy",
    "park": "park playground garden",
    "pharmacy": "pharmacy",
    "hospital": "hospital clinic medical",
    "parking": "parking garage",
    "museum": "museum gallery",
    "church": "church temple mosque synagogue",
    "transport": "station bus train subway metro tram airport",
}


def fsq_label(categories: Column) -> Column:
    """Return the cleaned first category label of an FSQ place, or null if it has none."""
    return clean(substring_index(empty_to_null(categories), ",", 1))


def osm_label(amenity: Column) -> Column:
    """Return the cleaned amenity of an OSM element, or an empty string if it has none."""
    return clean(coalesce(amenity, lit("")))


def canonical_category(label_column: str) -> Column:
    """Return the first category with a keyword in the cleaned label, falling back to the label.

    Keywords match as substrings, so 'parking' maps to park and 'barbershop' to bar. For more
    precise results, supply custom rules to ``placematch.matching.category_rules``.
    """
    branches = []
    for category, keywords in CATEGORY_KEYWORDS.items():
        condition = " OR ".join(
            f"contains({label_column}, '{keyword}')" for keyword in keywords.split()
        )
        branches.append(f"WHEN {condition} THEN '{category}'")
    return expr(f"CASE {' '.join(branches)} ELSE {label_column} END")
