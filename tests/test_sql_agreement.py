"""Check that queries match their reference SQL on regular and edge-case data."""

import math
from datetime import datetime
from importlib import import_module

import pytest

from holdfast.queries.catalogue import QUERIES
from tests.comparing import assert_same_rows, run_sql
from tests.samples import TABLES, make_export_line, read_rows, write_folder

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
# Synthetic test data, intentionally malformed.
EDGE_CASE_TEXT = 'it\'s \\ "odd" ${x} é \U0001f4de'
EDGE_CASE_LINES = [
    make_export_line('"a,""b"""'),
    make_export_line('stray"quote'),
    make_export_line('"unclosed'),
    make_export_line('"closed"late'),
    make_export_line('""'),
    make_export_line("\N{BYTE ORDER MARK}marked", tenure="1e1"),
    make_export_line("half", tenure="2.5"),
    make_export_line("huge", tenure="99999999999"),
    make_export_line("new", tenure="-1"),
    make_export_line("padded", tenure='" 7 "'),
    make_export_line("long") + ",",
    " ",
    "",
    None,
]


def add_skew(rows: list[dict], key_col: str | None = None) -> list[dict]:
    """Repeat the first row until it is about a third of the data, with new `key_col` values if set."""
    return rows + [
        rows[0] | ({key_col: -i} if key_col else {}) for i in range(1, len(rows) // 2)
    ]


def make_edge_case_models(data_dir: str) -> dict[str, list[dict]]:
    """Add trees to Production, terms and a duplicate `tree_no` to Staging, and an empty version."""
    versions, terms, trees = (read_rows(data_dir, name) for name in TABLES[-3:])
    churn_versions = sorted(
        (row for row in versions if row["model_name"] == "churn-prediction-model"),
        key=lambda row: row["version_no"],
    )
    id_by_stage = {row["stage"]: row["version_id"] for row in churn_versions}
    served_terms = [
        term for term in terms if term["version_id"] == id_by_stage["Production"]
    ]
    extra_terms = [
        term | {"version_id": id_by_stage["Staging"]} for term in served_terms[:9]
    ]
    extra_terms.append(
        served_terms[0]
        | {"feature": "gender", "category": EDGE_CASE_TEXT, "center": 0.3}
    )
    extra_trees = [
        tree | {"version_id": id_by_stage["Production"]} for tree in trees[:2]
    ]
    extra_trees.append(trees[0] | {"version_id": id_by_stage["Staging"], "tree_no": 2})
    return {
        "model_versions": [
            *versions,
            churn_versions[0] | {"version_id": -1, "model_name": EDGE_CASE_TEXT},
        ],
        "model_terms": terms
        + [t | {"term_id": -i} for i, t in enumerate(extra_terms, 1)],
        "model_trees": trees
        + [t | {"tree_id": -i} for i, t in enumerate(extra_trees, 1)],
    }


@pytest.fixture(scope="module")
def awkward(small, tmp_path_factory):
    """The small dataset with skewed keys, edge-case values, and constant, identical and null columns."""
    rows = {name: read_rows(small, name) for name in TABLES}
    train = [
        row | {"num_services": 3, "dependents": row["partner"]}
        for row in rows["train_set"]
    ]
    train[1] |= {
        "gender": EDGE_CASE_TEXT,
        "monthly_charges": 42.0,
        "total_charges": -5.0,
    }
    live = [row | {"tech_support": None} for row in rows["live_set"]]
    edge_cases = [
        {"gender": EDGE_CASE_TEXT, "contract": "", "seen_at": None},
        {"monthly_charges": math.nan, "avg_monthly_spend": -math.inf},
        {"tenure": -1, "partner": " ", "contract": "Weekly"},
        {"total_charges": 1e7, "seen_at": datetime(2025, 12, 28, 23, 59, 59)},
        {"tenure": None, "seen_at": datetime(2031, 1, 1)},
    ]
    live += [
        live[2] | overrides | {"record_id": -i}
        for i, overrides in enumerate(edge_cases, 1)
    ]
    delivery = {"delivery_id": -1, "delivered_at": datetime(2026, 3, 1)}
    lines = [
        delivery | {"line_no": i, "line_text": text}
        for i, text in enumerate(EDGE_CASE_LINES, 2)
    ]
    return write_folder(
        tmp_path_factory.mktemp("awkward"),
        small,
        subscribers=add_skew(rows["subscribers"], "row_id"),
        export_lines=add_skew(lines + rows["export_lines"]),
        train_set=add_skew(train, "row_id"),
        test_set=add_skew([train[0], *rows["test_set"]], "row_id"),
        live_set=add_skew(live),
        score_requests=add_skew(
            sorted(rows["score_requests"], key=lambda row: row["request_id"])
        ),
        prediction_log=add_skew(rows["prediction_log"]),
        run_scores=add_skew(rows["run_scores"]),
        **make_edge_case_models(small),
    )


def check(spark, query_name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[query_name](spark, data_dir),
        run_sql(SQL_BY_QUERY[query_name], data_dir),
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, awkward, name):
    check(spark, name, awkward)


@pytest.mark.parametrize(
    ("empty", "name"),
    [
        (table_name, name)
        for table_name, query_names in {
            "subscribers": "export_missing_counts churn_by_risk_level",
            "train_set": "feature_metadata standardize_features class_balance numeric_histograms "
            "check_prepared_data drift_by_week drift_by_caller",
            "test_set": "backtest_versions check_served_model",
            "live_set": "drift_check_production drift_psi drift_ks_test drift_chi_square "
            "numeric_summary dataset_summary numeric_correlations categorical_associations",
            "model_versions": "evaluate_and_promote register_round_winners compare_candidate_risk "
            "boosting_loss_curve segment_metrics backtest_versions",
        }.items()
        for name in query_names.split()
    ],
)
def test_query_matches_reference_sql_with_empty_table(
    spark, small, tmp_path, empty, name
):
    check(spark, name, write_folder(tmp_path, small, **{empty: []}))
