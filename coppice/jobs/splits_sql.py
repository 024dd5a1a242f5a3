"""Expected results of the split jobs, as DuckDB queries."""

from collections.abc import Sequence

from coppice.jobs.common_sql import (
    LABELLED_ACCOUNTS,
    LABELLED_SCANS,
    best_split_sql,
    unpivot_sql,
    split_scores_sql,
    threshold_scores_sql,
    decision_paths_sql,
)
from coppice.sources.tables import ACCOUNT_NUMERIC, ACCOUNT_TEXT, MEASURES


def _rule_sides_sql(accounts: str) -> str:
    return f"""(
        select rule_id, defaulted, value <= threshold as goes_left
        from {unpivot_sql(accounts, ACCOUNT_NUMERIC, "defaulted")} join split_rules using (feature)
        where threshold is not null
        union all
        select rule_id, defaulted, if(value is null, null, list_contains(categories, value))
        from {unpivot_sql(accounts, ACCOUNT_TEXT, "defaulted", "varchar")} join split_rules using (feature)
        where threshold is null and categories is not null)"""


def _subsets_sql(relation: str, features: Sequence[str], limit: int = 20) -> str:
    return f"""(
        with counts as (
            select feature, value, label, count(*) as n
            from {unpivot_sql(relation, features, "label", "varchar")} group by all),
        masks as (
            select feature, known, unnest(range(1, 1 << len(known))) as mask from (
                select feature, list(distinct value order by value) as known from counts
                where value is not null group by feature having count(distinct value) <= {limit}))
        select *, list_filter(known, lambda category, i: mask & (1 << (i - 1)) > 0) as categories
        from masks join counts using (feature))"""


def _best_subsets_sql(
    relation: str, features: Sequence[str], gain_column: str, limit: int = 20
) -> str:
    key = "feature, mask, categories"
    side_counts = f"""(
        select {key}, sum(if(list_contains(categories, value), n, 0)) as l, sum(n) - l as r
        from {_subsets_sql(relation, features, limit)} group by {key}, label)"""
    return f"select {key}, n_left, n_right, gain from {best_split_sql(split_scores_sql(side_counts, key), 'feature', gain_column, 'mask')}"


_RULE_SCORES = split_scores_sql(
    f"""(select rule_id, count(*) filter (goes_left) as l, count(*) - l as r
        from {_rule_sides_sql(LABELLED_ACCOUNTS)} group by rule_id, defaulted)""",
    "rule_id",
)
_RANKED_CATEGORIES = f"""(
    select feature_no, feature, label, value as category,
        if(value is null, null, dense_rank() over (partition by feature order by rate, value))::double as value
    from (
        select *, avg(label) over (partition by feature, value) as rate
        from {unpivot_sql(LABELLED_ACCOUNTS, ["district", "branch"], "label", "varchar")}))"""
_ACCOUNT_THRESHOLDS = threshold_scores_sql(
    unpivot_sql(LABELLED_ACCOUNTS, ACCOUNT_NUMERIC, "label")
)
_LOT_THRESHOLDS = threshold_scores_sql(
    unpivot_sql(LABELLED_SCANS, MEASURES, "lot_id, label"), "lot_id"
)
_LEAF_THRESHOLDS = threshold_scores_sql(
    unpivot_sql("leaves", MEASURES, "tree_no, node_no, label"), "tree_no, node_no"
)

ROUNDNESS_SIDES = """
    select scan_id, roundness,
        case when roundness <= 0.88 then 'left' when roundness is not null then 'right' end as side
    from bean_scans"""

OCCUPATION_SIDES = """
    select account_id, occupation, case when occupation in ('trader', 'student', 'café owner') then 'left'
        when occupation is not null then 'right' end as side
    from credit_accounts"""

RULE_SIDE_SIZES = f"""
    select rule_id, usable, if(usable, count(*) filter (goes_left), null) as n_left,
        if(usable, count(*) filter (not goes_left), null) as n_right,
        count(sides.rule_id) - n_left - n_right as n_neither
    from (
        select rule_id, if(threshold is null, categories is not null and feature in {ACCOUNT_TEXT},
            feature in {ACCOUNT_NUMERIC}) as usable
        from split_rules)
    left join {_rule_sides_sql("credit_accounts")} sides using (rule_id) group by rule_id, usable"""

RULE_GINI_SCORES = f"""
    select rule_id, n_left, n_right, left_gini as left_impurity, right_gini as right_impurity, gini_gain as gain
    from {_RULE_SCORES}"""

RULE_ENTROPY_SCORES = f"""
    select rule_id, left_entropy as left_impurity, right_entropy as right_impurity, info_gain, split_info, gain_ratio
    from {_RULE_SCORES}"""

VALID_RULES = f"""
    select rule_id, criterion, n_left, n_right, gain from (
        select *, unnest(['gini', 'entropy']) as criterion, unnest([gini_gain, gain_ratio]) as gain from {_RULE_SCORES})
    join split_rules using (rule_id)
    where least(n_left, n_right) >= min_instances and round(gain, 9) >= min_gain"""

BEST_RULES = f"""
    select feature, rule_id, n_left, n_right, gain
    from {best_split_sql(f"{_RULE_SCORES} join split_rules using (rule_id)", "feature", ties="rule_id")}"""

CANDIDATE_THRESHOLDS = f"""
    select feature, value + 0.0 as threshold, count(*) as n_rows
    from {unpivot_sql("bean_scans", MEASURES)} where not isnan(value) group by all"""

MAJOR_AXIS_GAIN_CURVE = f"""
    select threshold, n_left, n_right, info_gain
    from {threshold_scores_sql(unpivot_sql(LABELLED_SCANS, ["major_axis"], "label"))}"""

BEST_MEASURE_THRESHOLDS = f"""
    select feature, threshold, n_left, n_right, gain
    from {best_split_sql(threshold_scores_sql(unpivot_sql(LABELLED_SCANS, MEASURES, "label")), "feature")}"""

FEATURES_BY_GAIN_RATIO = f"""
    select feature, threshold, n_left, info_gain, gain_ratio,
        row_number() over (order by round(gain_ratio, 9) desc, feature_no)::int as feature_rank
    from {best_split_sql(f"(from {_ACCOUNT_THRESHOLDS} where least(n_left, n_right) >= 10)", "feature", "gain_ratio")}"""

CATEGORY_SUBSETS = f"""
    select feature, mask, categories, sum(n)::bigint as n_rows
    from {_subsets_sql("(select *, 0 as label from credit_accounts)", ACCOUNT_TEXT)}
    where list_contains(categories, value) group by all"""

BEST_CATEGORY_SUBSETS = _best_subsets_sql(
    LABELLED_ACCOUNTS, ["marital_status", "card_tier", "occupation"], "gini_gain"
)

BEST_SCANNER_SUBSET = _best_subsets_sql(
    LABELLED_SCANS, ["scanner"], "gain_ratio", limit=62
)

BEST_CENTROID_PREFIXES = f"""
    select feature, list(distinct category order by category) as categories, n_left, n_right, gain
    from {best_split_sql(threshold_scores_sql(_RANKED_CATEGORIES), "feature")} join {_RANKED_CATEGORIES} using (feature)
    where value <= threshold group by all"""

BEST_LOT_SPLITS = f"""
    select lots.lot_id, n_rows, feature, threshold, n_left, gain
    from (select lot_id, count(*) as n_rows from {LABELLED_SCANS} group by all) lots
    left join (from {best_split_sql(_LOT_THRESHOLDS, "lot_id")} where round(gain, 9) > 0.01) best
        on lots.lot_id is not distinct from best.lot_id"""

BEST_LEAF_SPLITS = f"""
    with leaves as materialized (
        select * exclude (feature) from {decision_paths_sql(LABELLED_SCANS, "model_name = 'bean_forest'")} where feature is null)
    select tree_no, node_no, n_rows, feature, threshold, gain
    from (select tree_no, node_no, count(*) as n_rows from leaves group by all)
    left join (from {best_split_sql(_LEAF_THRESHOLDS, "tree_no, node_no")} where round(gain, 9) > 0.01 and n > 10)
        using (tree_no, node_no)"""
