"""Clean the raw customer export into labeled feature rows, and report on dropped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.features import derived_columns
from holdfast.functions.literals import is_in, literal, stack
from holdfast.functions.rules import parse_or_default, is_allowed, validation_error
from holdfast.functions.values import is_decimal, is_missing
from holdfast.schema import EXPORT_TYPES, FIELDS, INPUTS, LABEL, YES_NO

CHURNED = f"int({LABEL} = 'Yes')"
_TYPED_INPUTS = {
    **{name: name for name in INPUTS},
    "total_charges": "try_cast(total_charges AS double)",
}
_MISSING_CONDITIONS = {
    **{name: is_missing(name, dtype) for name, dtype in EXPORT_TYPES.items()},
    "total_charges": f"(total_charges IS NULL OR NOT {is_decimal('total_charges')})",
}
MISSING_CELLS = " + ".join(
    f"int({condition})" for condition in _MISSING_CONDITIONS.values()
)
IS_COMPLETE = f"({MISSING_CELLS} = 0)"


def _matching_names_expr(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


MISSING_COLUMNS = _matching_names_expr(_MISSING_CONDITIONS)


def prepare_rows(
    export: DataFrame, passthrough_cols: Sequence[str], mean_charge: float
) -> DataFrame:
    """Drop incomplete rows and select `passthrough_cols`, the 23 features and a 0/1 label.

    Values are not validated: misspelled categories are kept, and any label but 'Yes' maps to 0.
    """
    typed = export.filter(IS_COMPLETE).selectExpr(
        *passthrough_cols,
        *(f"{expr} AS {name}" for name, expr in _TYPED_INPUTS.items()),
        f"{CHURNED} AS {LABEL}",
    )
    return typed.selectExpr(
        *passthrough_cols, *INPUTS, *derived_columns(mean_charge), LABEL
    )


def scoring_records(
    export: DataFrame, passthrough_cols: Sequence[str], mean_charge: float
) -> DataFrame:
    """Validate export rows as scoring requests.

    Returns `passthrough_cols`, the 23 features and the validation errors in `problems`. Missing
    inputs are treated as omitted from the request. Inputs that fail validation are set to null.
    """
    input_exprs = (
        f"if({is_missing(name, EXPORT_TYPES[name])}, NULL, string({name})) AS {name}"
        for name in INPUTS
    )
    checks = ", ".join(
        f"{literal(field.name)}, {validation_error(field, field.name)}"
        for field in FIELDS
    )
    validated = export.selectExpr(*passthrough_cols, *input_exprs).selectExpr(
        "*",
        f"map_filter(map({checks}), (name, found) -> found IS NOT NULL) AS problems",
    )
    parse_exprs = (
        f"if(problems[{literal(f.name)}] IS NULL, {parse_or_default(f, f.name)}, NULL) AS {f.name}"
        for f in FIELDS
    )
    typed = validated.selectExpr(*passthrough_cols, *parse_exprs, "problems")
    return typed.selectExpr("*", *derived_columns(mean_charge))


def build_split_index(export: DataFrame) -> DataFrame:
    """Select the columns needed for splitting: ID, label, charge and missing count (`gaps`)."""
    return export.selectExpr(
        "row_id", f"{CHURNED} AS {LABEL}", "monthly_charges", f"{MISSING_CELLS} AS gaps"
    )


def summarize_cleaning(split_index: DataFrame) -> DataFrame:
    """Return one row of cleaning counts, with the churn rate and mean charge of retained rows."""
    return split_index.selectExpr(
        "count(*) AS raw_rows",
        "coalesce(sum(gaps), 0) AS missing_cells",
        "count_if(gaps = 0) AS kept_rows",
        f"count_if(gaps = 0 AND {LABEL} = 1) AS churners",
        f"avg({LABEL}) FILTER (WHERE gaps = 0) AS churn_rate",
        "avg(monthly_charges) FILTER (WHERE gaps = 0) AS mean_charge",
    )


def missing_counts(export: DataFrame) -> DataFrame:
    """Count each export column's missing values and the rows dropped due to that column alone."""
    flags = export.selectExpr(
        *(
            f"int({condition}) AS {name}"
            for name, condition in _MISSING_CONDITIONS.items()
        )
    )
    totals = flags.selectExpr(
        "*", f"{' + '.join(_MISSING_CONDITIONS)} AS gaps"
    ).selectExpr(
        "count(*) AS row_count",
        *(f"count_if({name} = 1) AS {name}" for name in _MISSING_CONDITIONS),
        *(
            f"count_if({name} = 1 AND gaps = 1) AS only_{name}"
            for name in _MISSING_CONDITIONS
        ),
    )
    report_rows = (
        (literal(name), name, f"try_divide({name}, row_count)", f"only_{name}")
        for name in _MISSING_CONDITIONS
    )
    return totals.selectExpr(
        stack(
            report_rows, "column_name, missing_count, missing_share, only_cause_count"
        )
    )


def audit_rows(export: DataFrame) -> DataFrame:
    """Return export rows with missing values or values that fail scoring request validation."""
    rules = {
        field.name: is_allowed(field, _TYPED_INPUTS[field.name]) for field in FIELDS
    }
    rules[LABEL] = is_in(LABEL, YES_NO)
    invalid_conditions = {
        name: f"(NOT {rule} AND NOT {_MISSING_CONDITIONS[name]})"
        for name, rule in rules.items()
    }
    return export.filter(
        f"NOT ({IS_COMPLETE} AND {' AND '.join(rules.values())})"
    ).selectExpr(
        "*",
        f"NOT {IS_COMPLETE} AS dropped",
        f"{MISSING_COLUMNS} AS missing_columns",
        f"{_matching_names_expr(invalid_conditions)} AS invalid_columns",
    )
