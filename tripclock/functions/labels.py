"""Human-readable labels for the codes in trip records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Meter rate code labels used in profile reports.
RATE_LABELS = {
    1: "Standard",
    2: "JFK flat",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group ride",
    99: "Null/Unknown",
}
# Explanation reports use shorter labels for codes 6 and 99.
SHORT_RATE_LABELS = {**RATE_LABELS, 6: "Group", 99: "Unknown"}

# Payment type labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Company names by meter vendor code.
VENDOR_LABELS = {1: "CMT", 2: "Curb Mobility / VeriFone"}

WEEKDAY_LABELS = {0: "Mon", 1: "Tue", 2: "Wed", 3: "Thu", 4: "Fri", 5: "Sat", 6: "Sun"}

STANDARD_RATE = 1
AIRPORT_FLAT_RATE = 2
UNKNOWN_RATE = 99
FLEX_FARE_PAYMENT = 0


def decode_labels(code: Column, labels: Mapping, default: object = None) -> Column:
    """Map codes to labels using a small dictionary; unknown and null codes map to ``default``."""
    cases = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*cases, lit(default))
