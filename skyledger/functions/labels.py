"""Display labels for bands, aircraft families, routes and compact numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import MODEL_FAMILIES, OTHER_FAMILY, Bands

# The threshold, number format and suffix of each unit.
COMPACT_UNITS = ((1e9, "0.00", "B"), (1e6, "0.00", "M"), (1e3, "0.0", "K"))
UNKNOWN_PLACEHOLDER = "None"


def _case_when(
    cases: Sequence[tuple[Column, Column | str]], otherwise: Column | str
) -> Column:
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def band_label(value: Column, bands: Bands) -> Column:
    """Return the label of the value's band. Nulls match no upper bound, so they get the last label."""
    return _case_when(
        [(value < upper_bound, label) for upper_bound, label in bands.below],
        bands.otherwise,
    )


def model_family(
    model: Column, families: Sequence[tuple[str, str]] = MODEL_FAMILIES
) -> Column:
    """Return the family of the first keyword found in the model name, ignoring the name's case."""
    upper_model = F.upper(model)
    return _case_when(
        [(upper_model.contains(keyword), family) for keyword, family in families],
        OTHER_FAMILY,
    )


def format_route_endpoints(origin: Column | str, destination: Column | str) -> Column:
    """Format a route as ``MAD -> BCN``; return null if either airport is null."""
    return F.concat(origin, F.lit(" -> "), destination)


def format_route_label(
    code: Column | str, origin: Column | str, destination: Column | str
) -> Column:
    """Format a route as ``R0417 (MAD -> BCN)``. Null parts become a placeholder, so the label is never null."""
    placeholder = F.lit(UNKNOWN_PLACEHOLDER)
    return F.format_string(
        "%s (%s -> %s)",
        *(F.coalesce(part, placeholder) for part in (code, origin, destination))
    )


def format_compact_number(value: Column, prefix: str = "") -> Column:
    """Abbreviate a number for a KPI card: ``1.76M``, ``999``, ``$-1.5K``.

    ``format_number`` rounds the exact binary value half to even, whereas ``format_string``
    and ``bround`` round its shortest decimal representation and so turn 1,150 into 1.2K.
    """
    number = value.cast("double")
    magnitude = F.abs(number)

    def format_number(column: Column, pattern: str) -> Column:
        return F.call_function("format_number", column, F.lit(pattern))

    unit_cases = [
        (
            magnitude >= unit,
            F.concat(format_number(number / unit, pattern), F.lit(suffix)),
        )
        for unit, pattern, suffix in COMPACT_UNITS
    ]
    return F.concat(
        F.lit(prefix), _case_when(unit_cases, format_number(number, "#,##0"))
    )
