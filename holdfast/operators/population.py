"""A synthetic customer population with shifted distributions, for testing drift monitoring.

Compared with typical training data, customers are older and have shorter tenure, more expensive
fibre plans and shorter contracts. Every value is determined by the customer number and a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import draws
from holdfast.functions.features import DEFAULT_MEAN_CHARGE, derived_columns
from holdfast.functions.literals import literal
from holdfast.schema import (
    ADD_ONS,
    CONTRACTS,
    FEATURES,
    GENDERS,
    INTERNET_SERVICES,
    NO_INTERNET,
    NO_PHONE,
    PAYMENT_METHODS,
)

POPULATION_SEED = 2026

# Shifted distributions: 'Yes' probabilities, other category probabilities and numeric parameters.
YES_SHARES = {
    "partner": 0.35,
    "dependents": 0.20,
    "phone_service": 0.90,
    "multiple_lines": 0.45,
    "online_security": 0.15,
    "online_backup": 0.20,
    "device_protection": 0.18,
    "tech_support": 0.12,
    "streaming_tv": 0.40,
    "streaming_movies": 0.38,
    "paperless_billing": 0.75,
}
CATEGORY_SHARES = {
    **{name: {"Yes": share, "No": 1 - share} for name, share in YES_SHARES.items()},
    "gender": dict(zip(GENDERS, (0.505, 0.495))),
    "senior_citizen": {0: 0.65, 1: 0.35},
    "internet_service": dict(zip(INTERNET_SERVICES, (0.20, 0.70, 0.10))),
    "contract": dict(zip(CONTRACTS, (0.80, 0.12, 0.08))),
    "payment_method": dict(zip(PAYMENT_METHODS, (0.50, 0.15, 0.20, 0.15))),
}
MEAN_TENURE, MAX_TENURE = 10, 72
MEAN_CHARGE = 85
CHARGE_DEVIATION = 20
MIN_CHARGE = 20
MAX_CHARGE = 120
BILLING_NOISE = 0.15

# Maps each dependent column to its required service and its value for customers without it.
_SERVICE_DEPENDENCIES = {
    "multiple_lines": ("phone_service", NO_PHONE),
    **dict.fromkeys(ADD_ONS, ("internet_service", NO_INTERNET)),
}
_DECIMALS = {
    "monthly_charges": 2,
    "total_charges": 2,
    "avg_monthly_spend": 4,
    "monthly_charge_ratio": 4,
}


def skewed_customers(
    spark: SparkSession, num_rows: int, seed: int = POPULATION_SEED
) -> DataFrame:
    """Generate `num_rows` customers with `customer_no` and the 23 features, without a shuffle."""
    key = "customer_no"
    tenure = draws.exponential(key, seed, "tenure", MEAN_TENURE)
    charge = draws.normal(key, seed, "charge", MEAN_CHARGE, CHARGE_DEVIATION)
    noise = f"(1 + {literal(BILLING_NOISE)} * (2 * {draws.uniform(key, seed, 'billing')} - 1))"
    customer_numbers = spark.range(1, num_rows + 1).toDF(key)
    sampled = customer_numbers.selectExpr(
        key,
        *(
            f"{draws.choice(key, seed, name, shares)} AS {name}"
            for name, shares in CATEGORY_SHARES.items()
        ),
        f"int(least({tenure}, {MAX_TENURE})) AS tenure",
        f"least(greatest({charge}, {MIN_CHARGE}), {MAX_CHARGE}) AS monthly_charges",
    )
    inputs = sampled.selectExpr(
        f"* EXCEPT ({', '.join(_SERVICE_DEPENDENCIES)})",
        *(
            f"if({service} = 'No', {literal(no_service_value)}, {name}) AS {name}"
            for name, (service, no_service_value) in _SERVICE_DEPENDENCIES.items()
        ),
        f"tenure * monthly_charges * {noise} AS total_charges",
    )
    round_exprs = {
        name: f"bround({name}, {scale}) AS {name}" for name, scale in _DECIMALS.items()
    }
    features_df = inputs.selectExpr("*", *derived_columns(DEFAULT_MEAN_CHARGE))
    return features_df.selectExpr(
        key, *(round_exprs.get(name, name) for name in FEATURES)
    )
