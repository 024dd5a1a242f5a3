"""Expected final tables of the streaming jobs, as DuckDB batch queries over the full input."""

from coppice.jobs.common_sql import (
    LABELLED_ACCOUNTS,
    MEASURE_VECTOR,
    PARSED_REQUESTS,
    best_split_sql,
    majority_vote_sql,
    unpivot_sql,
    threshold_scores_sql,
    decision_paths_sql,
    weighted_metrics_sql,
)
from coppice.sources.tables import ACCOUNT_ORDERED, MEASURES

_VALID_REQUESTS = f"(select * from {PARSED_REQUESTS} where {' and '.join(f'{name} is not null' for name in MEASURES)})"
_WEEKLY_SCORES = """(
    select distinct on (score_id) *, date_trunc('week', make_timestamp(epoch_us(scored_at)))::date as week_start
    from holdout_scores)"""

REQUEST_PREDICTIONS = f"""
    select request_id, prediction, votes from {majority_vote_sql(decision_paths_sql(_VALID_REQUESTS, "model_name = 'bean_forest'"), "request_id")}"""

DAILY_PREDICTION_COUNTS = f"""
    select make_timestamp(epoch_us(sent_at))::date as sent_day, scanner, prediction, count(*) as n_requests
    from {decision_paths_sql(_VALID_REQUESTS, "model_name = 'bean_tree'")} where feature is null and sent_at is not null group by all"""

PAIRED_SCANS = f"""
    select distinct scan_id, scanned_at, labelled_at, variety as label, {MEASURE_VECTOR} as features
    from bean_scans join bean_labels using (scan_id)
    where variety is not null and abs(epoch_us(labelled_at) - epoch_us(scanned_at)) <= 168 * 3600 * 1000000::bigint"""

WEEKLY_METRICS = f"select * exclude (weighted_recall) from {weighted_metrics_sql(_WEEKLY_SCORES, 'run_id, week_start')}"

BEST_ORDERED_THRESHOLDS = f"""
    select feature, threshold, n_left, n_right, gain
    from {best_split_sql(threshold_scores_sql(unpivot_sql(LABELLED_ACCOUNTS, ACCOUNT_ORDERED, "label")), "feature")}"""
