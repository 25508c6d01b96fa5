"""DuckDB reference SQL for encoding and balancing queries without sampling or model fitting."""

from holdfast.queries.common_sql import cells, union_datasets, quoted
from holdfast.schema import CATEGORICAL, NUMERIC

_SCALED = {name: f"""({name} - (SELECT avg({name}) FROM train_set)) / (
        SELECT CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END
        FROM train_set)""" for name in NUMERIC}

STANDARDIZE_FEATURES = f"""
    SELECT dataset, row_id, {", ".join(f"{expr} AS {name}" for name, expr in _SCALED.items())}
    FROM {union_datasets("train_set", "test_set", columns="*")} WHERE EXISTS (FROM train_set)"""

ONE_HOT_INDICES = f"""
    SELECT feature, category, (6 + row_number() OVER (
        ORDER BY list_position([{quoted(CATEGORICAL)}], feature), category))::int AS slot_no,
        count(*) AS train_rows
    FROM {cells("train_set", CATEGORICAL)} GROUP BY feature, category"""

ENCODE_LIVE_SET = f"""
    WITH records AS (
        SELECT DISTINCT * FROM live_set
        WHERE {" AND ".join(f"isfinite({name}::double)" for name in NUMERIC)}),
    one_hot AS (
        SELECT record_id,
            list((c.category IS NOT DISTINCT FROM s.category)::double ORDER BY slot_no) AS slots
        FROM {cells("records", CATEGORICAL, "record_id")} c JOIN ({ONE_HOT_INDICES}) s USING (feature)
        GROUP BY record_id)
    SELECT record_id, [{", ".join(_SCALED.values())}] || slots AS features,
        (16 - list_sum(slots))::int AS unknown_count
    FROM records JOIN one_hot USING (record_id)"""

CLASS_BALANCE = """
    SELECT churn, row_count, row_count / sum(row_count) OVER () AS row_share,
        sum(row_count) OVER () / (count(*) OVER () * row_count) AS class_weight,
        max(row_count) OVER () - row_count AS rows_to_add
    FROM (SELECT churn, count(*) AS row_count FROM train_set GROUP BY churn)"""
