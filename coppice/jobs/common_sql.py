"""Shared SQL fragments for the DuckDB reference queries.

Each ``*_sql`` module defines the expected results of the corresponding job module. The queries prioritize
simplicity over scale, using full sorts and pairwise comparisons; tests run them on small tables and compare
the results with the job output.
"""

from collections.abc import Sequence

from coppice.sources.tables import MEASURES

MEASURE_LIST = ", ".join(MEASURES)
LABELLED_SCANS = """(
    select s.*, variety as label from bean_scans s join bean_labels using (scan_id) where label is not null)"""
LABELLED_ACCOUNTS = (
    "(select *, defaulted as label from credit_accounts where defaulted in (0, 1))"
)
MEASURE_VECTOR = (
    "["
    + ", ".join(f"if(isnan({m}::double) is false, {m}::double, 0)" for m in MEASURES)
    + "]"
)


def unpivot_sql(
    table: str, features: Sequence[str], id_cols: str = "", as_type: str = "double"
) -> str:
    """Return SQL that unpivots ``table`` to long format: ``id_cols``, ``feature_no``, ``feature`` and ``value``."""
    feature_structs = ", ".join(
        f"{{'feature_no': {feature_no}, 'feature': '{name}', 'value': {name}::{as_type}}}"
        for feature_no, name in enumerate(features)
    )
    return f"(select {id_cols + ',' if id_cols else ''} unnest([{feature_structs}], recursive := true) from {table})"


def binned(long_table: str, num_bins: int) -> str:
    """Return SQL that adds each value's equal-frequency ``bin_no`` to a long-format table."""
    return f"""(
        select *, least({num_bins - 1},
            (rank() over (partition by feature order by value nulls first) - 1) * {num_bins}
            // greatest(count(*) over (partition by feature) - 1, 1))::int as bin_no
        from {long_table})"""


def split_scores_sql(class_counts: str, key_cols: str) -> str:
    """Return SQL that scores each split by Gini and entropy from its left (``l``) and right (``r``) class counts."""

    def entropy_term_sql(proportion: str) -> str:
        return f"if({proportion} > 0, -({proportion}) * log2(greatest({proportion}, 1e-300)), 0)"

    return f"""(
        select *, gini - (n_left * left_gini + n_right * right_gini) / n as gini_gain,
            entropy - (n_left * left_entropy + n_right * right_entropy) / n as info_gain,
            {entropy_term_sql("n_left / n")} + {entropy_term_sql("n_right / n")} as split_info, info_gain / split_info as gain_ratio
        from (
            select {key_cols}, n_left, n_right, n,
                1 - sum((l / n_left) ** 2) as left_gini, sum({entropy_term_sql("l / n_left")}) as left_entropy,
                1 - sum((r / n_right) ** 2) as right_gini, sum({entropy_term_sql("r / n_right")}) as right_entropy,
                1 - sum(((l + r) / n) ** 2) as gini, sum({entropy_term_sql("(l + r) / n")}) as entropy
            from (
                select *, (sum(l) over split)::bigint as n_left, (sum(r) over split)::bigint as n_right,
                    n_left + n_right as n
                from {class_counts} window split as (partition by {key_cols}))
            where n_left > 0 and n_right > 0
            group by all))"""


def threshold_scores_sql(long_table: str, node_key: str = "") -> str:
    """Apply ``split_scores_sql`` per ``node_key``, using each value in a labelled long-format table as a threshold."""
    key_cols = f"{node_key + ',' if node_key else ''} feature_no, feature"
    class_counts = f"""(
        with counts as (select row({key_cols}) as search, {key_cols}, value, label, count(*) as n from {long_table} group by all)
        select {key_cols}, v.value as threshold,
            sum(coalesce(n, 0)) over (partition by v.search, c.label order by v.value nulls last) as l,
            sum(coalesce(n, 0)) over (partition by v.search, c.label) - l as r
        from (select distinct search, {key_cols}, value from counts) v
        join (select distinct search, label from counts) c on c.search is not distinct from v.search
        left join (select search, value, label, n from counts) k
            on k.search is not distinct from v.search and k.value is not distinct from v.value and k.label = c.label)"""
    return split_scores_sql(
        f"(select * from {class_counts} where not isnan(threshold))",
        f"{key_cols}, threshold",
    )


def best_split_sql(
    scores: str,
    group_cols: str,
    gain: str = "gini_gain",
    ties: str = "feature_no, threshold",
) -> str:
    """Return SQL that selects the highest-gain split in each group, using ``ties`` as the tiebreaker."""
    return f"""(
        select *, {gain} as gain from {scores}
        qualify row_number() over (partition by {group_cols} order by round({gain}, 9) desc, {ties}) = 1)"""


def decision_paths_sql(
    table: str,
    model_filter: str,
    numeric_cols: Sequence[str] = MEASURES,
    categorical_cols: Sequence[str] = (),
) -> str:
    """Return SQL that lists the nodes each row of ``table`` visits in the stored trees matching ``model_filter``."""
    numeric_expr = (
        "case n.feature "
        + " ".join(f"when '{name}' then r.{name}::double" for name in numeric_cols)
        + " end"
    )
    category_expr = (
        "case n.feature "
        + " ".join(f"when '{name}' then r.{name}" for name in categorical_cols)
        + " end"
        if categorical_cols
        else "null"
    )
    return f"""(
        with recursive
            numbered as materialized (select row_number() over () as row_no, * from {table}),
            nodes as materialized (select * from tree_nodes where {model_filter}),
            walk as (
                select row_no, model_name, tree_no, node_no from numbered, nodes where node_no = 1
                union all
                select row_no, model_name, tree_no, 2 * node_no + if(
                    if(threshold is null, list_contains(categories, {category_expr}), {numeric_expr} <= threshold), 0, 1)
                from walk join nodes n using (model_name, tree_no, node_no) join numbered r using (row_no)
                where n.feature is not null)
        select * from walk join nodes using (model_name, tree_no, node_no) join numbered using (row_no))"""


def majority_vote_sql(decision_paths: str, group_cols: str) -> str:
    """Return SQL for the majority-vote prediction per row and ``group_cols``, breaking ties by lowest ``tree_no``."""
    return f"""(
        select row_no, {group_cols}, prediction, count(*)::int as votes from {decision_paths} where feature is null
        group by row_no, {group_cols}, prediction
        qualify row_number() over (partition by row_no, {group_cols} order by count(*) desc, min(tree_no)) = 1)"""


def class_metrics_sql(predictions: str, group_cols: str) -> str:
    """Return SQL for the counts and metrics of each class that appears as a label or a prediction."""
    return f"""(
        select {group_cols}, class_no, count_if(label = class_no)::bigint as n_true,
            count_if(prediction = class_no)::bigint as n_predicted, count_if(label = prediction)::bigint as n_correct,
            if(n_predicted = 0, 0, n_correct / n_predicted) as class_precision,
            if(n_true = 0, 0, n_correct / n_true) as class_recall, 2 * n_correct / (n_true + n_predicted) as class_f1
        from (select *, unnest(list_distinct([label, prediction])) as class_no from {predictions})
        where label is not null and prediction is not null
        group by {group_cols}, class_no)"""


def weighted_metrics_sql(predictions: str, group_cols: str) -> str:
    """Return SQL for the accuracy and weighted precision, recall and F1 of each group."""
    weighted_means = ", ".join(
        f"sum(n_true * class_{m}) / sum(n_true) as weighted_{m}"
        for m in ("precision", "recall", "f1")
    )
    return f"""(
        select {group_cols}, sum(n_true)::bigint as n_rows, sum(n_correct) / sum(n_true) as accuracy, {weighted_means}
        from {class_metrics_sql(predictions, group_cols)} group by all)"""


_JSON_NUMBERS = ", ".join(
    f"if(json_type(object, '{name}') in ('BIGINT', 'UBIGINT', 'DOUBLE'),"
    f" try_cast(object ->> '{name}' as double), null) as {name}"
    for name in MEASURES
)
PARSED_REQUESTS = f"""(
    select *, {_JSON_NUMBERS} from (
        select distinct request_id, scanner, sent_at,
            if(json_valid(payload) and regexp_matches(payload, '^\\s*\\{{'), payload, null) as object
        from score_requests))"""
