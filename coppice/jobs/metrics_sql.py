"""DuckDB reference queries for the evaluation jobs."""

from coppice.jobs.common_sql import class_metrics_sql, weighted_metrics_sql

_DEDUPLICATED_SCORES = "(select distinct on (score_id) * from holdout_scores)"

CONFUSION_PER_RUN = f"""
    select run_id, label, prediction, count(*) as n_rows,
        count(*) / sum(count(*)) over (partition by run_id, label) as label_share
    from {_DEDUPLICATED_SCORES} where label is not null and prediction is not null group by run_id, label, prediction"""

CLASS_METRICS_PER_RUN = (
    f"select * from {class_metrics_sql(_DEDUPLICATED_SCORES, 'run_id')}"
)

WEIGHTED_METRICS_PER_RUN = (
    f"select * from {weighted_metrics_sql(_DEDUPLICATED_SCORES, 'run_id')}"
)

# Compute AUC with the rank-sum formula (Mann and Whitney, 1947), assigning tied scores their mean rank.
AUC_PER_RUN = f"""
    select run_id, count(*) filter (label = 1) as n_positive, count(*) filter (label != 1) as n_negative,
        (sum(mean_rank) filter (label = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) as auc
    from (
        select run_id, label, (rank() over scores + count(*) over scores) / 2 as mean_rank
        from {_DEDUPLICATED_SCORES} where label is not null and not isnan(probability[2])
        window scores as (partition by run_id order by probability[2]))
    group by run_id"""
