"""Default business rules for the airline. Functions that use a rule also accept it as a parameter."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Bands:
    """Labelled numeric buckets.

    A value gets the first label in ``below`` whose upper bound is greater than the value, else ``otherwise``.
    """

    below: tuple[tuple[float, str], ...]
    otherwise: str


# Strings treated as null, compared after trimming and upper-casing.
NULL_PLACEHOLDERS = ("", "NA", "N/A", "NULL", "NONE", "NAN")

# Route distance in kilometres, airport tax per departing ticket, and passenger age in years.
DISTANCE_BANDS = Bands(((1500, "short"), (4000, "medium"), (8000, "long")), "very long")
AIRPORT_TAX_BANDS = Bands(((20, "low"), (50, "medium")), "high")
AGE_GROUPS = Bands(((18, "under 18"), (35, "18-34"), (55, "35-54")), "55+")

# The first keyword found in the upper-cased model name determines the aircraft family.
MODEL_FAMILIES = (("AIRBUS", "Airbus"), ("BOEING", "Boeing"))
OTHER_FAMILY = "Other"

# Compute ages as of a fixed date rather than the current date so that reruns are reproducible.
AS_OF_DATE = date(2026, 1, 1)
LAST_FULL_YEAR = AS_OF_DATE.year - 1
DAYS_PER_YEAR = 365.25

# Cabin class values in the tickets table, and seat count columns in the airplanes table.
CABINS = ("economy", "premium", "business")
UPPER_CABINS = ("premium", "business")
SEAT_COLUMNS = ("seats_business", "seats_premium", "seats_economy")
