"""DuckDB reference queries for the stored model jobs."""

from coppice.jobs.common_sql import (
    LABELLED_SCANS,
    majority_vote_sql,
    decision_paths_sql,
    weighted_metrics_sql,
)
from coppice.sources.tables import ACCOUNT_NUMERIC, ACCOUNT_TEXT, MEASURES


def _node_stats_sql(model_filter: str) -> str:
    return f"""(
        with nodes as materialized (
            select *, coalesce(n, 0)::bigint as n_rows, coalesce(gini, 0) as impurity,
                coalesce(hits, 0)::bigint as n_correct
            from (from tree_nodes where {model_filter}) left join (
                select model_name, tree_no, node_no, sum(n) as n, 1 - sum(n * n) / sum(n) ** 2 as gini,
                    first(label order by n desc, label) as majority, sum(n) filter (label = prediction) as hits
                from (
                    select model_name, tree_no, node_no, prediction, label, count(*) as n
                    from {decision_paths_sql(LABELLED_SCANS, model_filter)} group by all)
                group by all) using (model_name, tree_no, node_no))
        select parent.*, if(parent.feature is null, null, parent.impurity - (
            select sum(child.n_rows * child.impurity) from nodes child
            where (child.model_name, child.tree_no, child.node_no // 2)
                = (parent.model_name, parent.tree_no, parent.node_no)
            ) / greatest(parent.n_rows, 1)) as decrease
        from nodes parent)"""


def _pruned_nodes_sql(thresholds: str) -> str:
    return f"""(
        with recursive nodes as materialized (
            select *, feature is null or (node_no > 1 and round(decrease, 9) < min_decrease) as is_leaf
            from {_node_stats_sql("model_name = 'bean_tree'")}, (select unnest({thresholds}::double[]) as min_decrease)),
        kept as (
            select * from nodes where node_no = 1
            union all
            select nodes.* from kept join nodes
                on nodes.node_no // 2 = kept.node_no and nodes.min_decrease = kept.min_decrease
            where not kept.is_leaf)
        from kept)"""


_LARGE_FOREST = "model_name = 'bean_forest_large'"
_ACCOUNTS = "(select *, defaulted::varchar as label from credit_accounts)"
_BEAN_VOTES = majority_vote_sql(
    decision_paths_sql(LABELLED_SCANS, "starts_with(model_name, 'bean_')"),
    "model_name, label",
)
_CREDIT_VISITS = decision_paths_sql(
    _ACCOUNTS, "starts_with(model_name, 'credit_')", ACCOUNT_NUMERIC, ACCOUNT_TEXT
)
_CREDIT_VOTES = majority_vote_sql(_CREDIT_VISITS, "model_name, label")
_FOREST_SIZES = "(select unnest([1, 2, 5, 10, 20, 50, 100]) as n_trees)"
_VISITS_BY_FOREST_SIZE = f"(select * from {decision_paths_sql(LABELLED_SCANS, _LARGE_FOREST)} join {_FOREST_SIZES} on tree_no < n_trees)"

TREE_SUMMARIES = """
    select model_name, tree_no, count(*)::int as n_nodes, count(*) filter (feature is null)::int as n_leaves,
        (max(length(bin(node_no))) - 1)::int as depth, count(distinct feature)::int as n_features,
        coalesce(list(distinct feature order by feature) filter (feature is not null), []) as features
    from tree_nodes group by all"""

TREE_LEAVES = f"""
    select scan_id, node_no, prediction from {decision_paths_sql("bean_scans", "model_name = 'bean_tree'")} where feature is null"""

FOREST_VOTES = f"""
    select scan_id, prediction, votes from {majority_vote_sql(decision_paths_sql("bean_scans", "model_name = 'bean_forest'"), "scan_id")}"""

LARGE_FOREST_SHARES = f"""
    select scan_id, prediction as variety, count(*)::int as votes,
        count(*) / sum(count(*)) over (partition by scan_id) as share
    from {decision_paths_sql("(select distinct * from bean_scans)", _LARGE_FOREST)}
    where feature is null group by scan_id, prediction"""

DEFAULT_PROBABILITIES = f"""
    with visited as materialized (
        select row_no, account_id, tree_no, feature, prediction
        from {decision_paths_sql(_ACCOUNTS, "model_name = 'credit_forest'", ACCOUNT_NUMERIC, ACCOUNT_TEXT)} where feature is null)
    select account_id, default_probability, prediction from {majority_vote_sql("visited", "account_id")}
    join (select account_id, avg((prediction = '1')::int) as default_probability from visited group by all)
        using (account_id)"""

NODE_STATISTICS = f"""
    select model_name, tree_no, node_no, n_rows, impurity, majority, n_correct
    from {_node_stats_sql("model_name in ('bean_tree', 'bean_forest')")}"""

PRUNED_TREE = f"""
    select node_no, if(is_leaf, null, feature) as feature, if(is_leaf, null, threshold) as threshold,
        if(is_leaf, null, decrease) as decrease, n_rows, prediction
    from {_pruned_nodes_sql("[0.01]")}"""

PRUNED_TREE_SIZES = f"""
    select min_decrease, count(*)::int as n_nodes, count(*) filter (is_leaf)::int as n_leaves,
        (max(length(bin(node_no))) - 1)::int as depth,
        sum(n_correct) filter (is_leaf) / nullif(max(n_rows), 0) as accuracy
    from {_pruned_nodes_sql("[0, 0.001, 0.01, 0.05, 0.1, 0.2]")} group by all"""

FOREST_IMPORTANCES = f"""
    with removed as (
        select tree_no, feature, sum(n_rows * decrease) as own, sum(own) over (partition by tree_no) as total
        from {_node_stats_sql("model_name = 'bean_forest'")} where feature is not null group by tree_no, feature
        qualify total > 1e-9)
    select feature, coalesce(sum(own / total) / (select count(distinct tree_no) from removed), 0) as importance
    from (select unnest({list(MEASURES)}) as feature) left join removed using (feature) group by feature"""

STORED_MODEL_METRICS = f"""
    from {weighted_metrics_sql(_BEAN_VOTES, "model_name")} union all from {weighted_metrics_sql(_CREDIT_VOTES, "model_name")}"""

ACCURACY_BY_FOREST_SIZE = f"""
    select n_trees, count(label) as n_rows, count(*) filter (prediction = label) as n_correct,
        n_correct / nullif(n_rows, 0) as accuracy
    from {_FOREST_SIZES} left join {majority_vote_sql(_VISITS_BY_FOREST_SIZE, "n_trees, label")} using (n_trees) group by n_trees"""

DEFAULT_REASONS = f"""
    with steps as (
        select account_id, feature, (prediction = '1')::int as vote,
            lead(vote) over (partition by account_id, tree_no order by node_no) - vote as credit,
            count(*) filter (node_no = 1) over account as n_trees,
            sum(vote) filter (feature is null) over account / n_trees as default_probability
        from {decision_paths_sql("credit_accounts", "model_name = 'credit_forest'", ACCOUNT_NUMERIC, ACCOUNT_TEXT)}
        window account as (partition by account_id))
    select account_id, feature, sum(credit) / n_trees as contribution,
        row_number() over (
            partition by account_id
            order by sum(credit) desc, list_position({[*ACCOUNT_NUMERIC, *ACCOUNT_TEXT]}, feature))::int as reason_rank,
        default_probability
    from steps group by account_id, feature, n_trees, default_probability having sum(credit) != 0"""
