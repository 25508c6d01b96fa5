"""Definitions of the four derived features, shared by training, serving and audits."""

from __future__ import annotations

from holdfast.functions.literals import is_in, literal
from holdfast.schema import NO_INTERNET, NO_PHONE, SERVICES

# Fallback divisor for when no training table supplies a mean monthly charge.
DEFAULT_MEAN_CHARGE = 64.76
LONG_TERM_MONTHS = 24
# The values of a service column that mean the customer does not have the service.
NO_SERVICE_VALUES = ("No", NO_PHONE, NO_INTERNET)

DERIVED_FEATURE_INPUTS = {
    "avg_monthly_spend": ("total_charges", "tenure"),
    "monthly_charge_ratio": ("monthly_charges",),
    "num_services": SERVICES,
    "is_long_term": ("tenure",),
}


def derived_formulas(mean_charge: float) -> dict[str, str]:
    """Return the SQL expression for each derived feature. Division by zero yields null."""
    return {
        "avg_monthly_spend": "try_divide(total_charges, tenure + 1D)",
        "monthly_charge_ratio": f"try_divide(monthly_charges, {literal(float(mean_charge))})",
        "num_services": " + ".join(
            f"int(NOT {is_in(name, NO_SERVICE_VALUES)})" for name in SERVICES
        ),
        "is_long_term": f"int(tenure > {LONG_TERM_MONTHS})",
    }


def derived_columns(mean_charge: float) -> list[str]:
    """Return the derived features as aliased expressions, in schema order."""
    return [
        f"{formula} AS {name}"
        for name, formula in derived_formulas(mean_charge).items()
    ]
