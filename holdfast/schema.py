"""Customer record schema: fields, valid values and feature roles."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A customer input field. Fields without a default are required in scoring records."""

    name: str
    source_name: str
    dtype: str = "string"
    values: tuple[str, ...] = ()
    low: int | None = None
    high: int | None = None
    default: str | int | None = None


# Valid values of the string fields, as spelled in the billing system.
YES_NO = ("Yes", "No")
NO_PHONE = "No phone service"
NO_INTERNET = "No internet service"
ADD_ON_VALUES = (*YES_NO, NO_INTERNET)
GENDERS = ("Male", "Female")
INTERNET_SERVICES = ("DSL", "Fiber optic", "No")
CONTRACTS = ("Month-to-month", "One year", "Two year")
PAYMENT_METHODS = (
    "Electronic check",
    "Mailed check",
    "Bank transfer (automatic)",
    "Credit card (automatic)",
)

# The 19 input fields in export order. Source names are the CSV headers and the JSON keys.
FIELDS = (
    Field("gender", "gender", values=GENDERS, default="Male"),
    Field("senior_citizen", "SeniorCitizen", "int", low=0, high=1, default=0),
    Field("partner", "Partner", values=YES_NO, default="No"),
    Field("dependents", "Dependents", values=YES_NO, default="No"),
    Field("tenure", "tenure", "int", low=0, high=100),
    Field("phone_service", "PhoneService", values=YES_NO, default="Yes"),
    Field("multiple_lines", "MultipleLines", values=(*YES_NO, NO_PHONE), default="No"),
    Field("internet_service", "InternetService", values=INTERNET_SERVICES),
    Field("online_security", "OnlineSecurity", values=ADD_ON_VALUES, default="No"),
    Field("online_backup", "OnlineBackup", values=ADD_ON_VALUES, default="No"),
    Field("device_protection", "DeviceProtection", values=ADD_ON_VALUES, default="No"),
    Field("tech_support", "TechSupport", values=ADD_ON_VALUES, default="No"),
    Field("streaming_tv", "StreamingTV", values=ADD_ON_VALUES, default="No"),
    Field("streaming_movies", "StreamingMovies", values=ADD_ON_VALUES, default="No"),
    Field("contract", "Contract", values=CONTRACTS),
    Field("paperless_billing", "PaperlessBilling", values=YES_NO, default="Yes"),
    Field("payment_method", "PaymentMethod", values=PAYMENT_METHODS),
    Field("monthly_charges", "MonthlyCharges", "double", low=0),
    Field("total_charges", "TotalCharges", "double", low=0),
)

LABEL = "churn"
INPUTS = tuple(field.name for field in FIELDS)
DERIVED = ("avg_monthly_spend", "monthly_charge_ratio", "num_services", "is_long_term")
FEATURES = INPUTS + DERIVED
NUMERIC = ("tenure", "monthly_charges", "total_charges", *DERIVED)
CATEGORICAL = tuple(name for name in INPUTS if name not in NUMERIC)
# Numeric features that are binary, and are therefore monitored as categorical.
FLAGS = ("is_long_term",)
ADD_ONS = tuple(field.name for field in FIELDS if field.values == ADD_ON_VALUES)
SERVICES = ("phone_service", "multiple_lines", "internet_service", *ADD_ONS)

# The raw export stores total_charges as a string because it is blank for new customers.
EXPORT_TYPES = {
    "customer_id": "string",
    **{field.name: field.dtype for field in FIELDS},
    "total_charges": "string",
    LABEL: "string",
}
FEATURE_TYPES = {
    **{field.name: field.dtype for field in FIELDS},
    **dict(zip(DERIVED, ("double", "double", "int", "int"))),
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


# Streaming reads cannot infer a schema, so streamed tables need an explicit one.
EXPORT_LINES_SCHEMA = (
    "delivery_id bigint, line_no bigint, delivered_at timestamp_ntz, line_text string"
)
REQUESTS_SCHEMA = "request_id bigint, caller string, endpoint string, received_at timestamp_ntz, body string"
PREDICTION_LOG_SCHEMA = (
    "prediction_id string, customer_id string, version_id bigint, probability double, "
    "served_at timestamp_ntz, logged_at timestamp_ntz"
)
LIVE_SCHEMA = (
    "record_id bigint, customer_id string, seen_at timestamp_ntz, loaded_at timestamp_ntz, "
    + to_ddl(FEATURE_TYPES)
)


@dataclass(frozen=True)
class Roles:
    """The numeric and categorical feature columns. All other columns are ignored."""

    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL

    @property
    def features(self) -> tuple[str, ...]:
        """All features, numeric ones first."""
        return self.numeric + self.categorical

    @property
    def continuous(self) -> tuple[str, ...]:
        """Numeric features, excluding binary flags."""
        return tuple(name for name in self.numeric if name not in FLAGS)

    def only(self, names: Collection[str]) -> Roles:
        """Return a copy restricted to the features in `names`."""
        return Roles(
            tuple(name for name in self.numeric if name in names),
            tuple(name for name in self.categorical if name in names),
        )

    def without(self, names: Collection[str]) -> Roles:
        """Return a copy excluding the features in `names`."""
        return self.only(set(self.features) - set(names))


DEFAULT_FEATURE_ROLES = Roles()
