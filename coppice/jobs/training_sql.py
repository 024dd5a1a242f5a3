"""Expected trees of the training jobs, as DuckDB queries with one set of CTEs per tree level."""

from collections.abc import Callable

from coppice.jobs.common_sql import (
    LABELLED_ACCOUNTS,
    LABELLED_SCANS,
    best_split_sql,
    binned,
    unpivot_sql,
    threshold_scores_sql,
    decision_paths_sql,
    weighted_metrics_sql,
)
from coppice.sources.tables import ACCOUNT_NUMERIC, ACCOUNT_TEXT, MEASURES


def _train_tree_sql(
    relation: str,
    cells: str,
    max_depth: int,
    gain_column: str = "gini_gain",
    min_gain: float = 0.01,
    in_node: Callable[[str], str] = str,
) -> str:
    """Build a query that trains one tree per value of the ``tree`` column in ``relation`` and returns the nodes.

    ``cells`` is the unpivoted ``numbered`` CTE. ``in_node`` optionally recomputes its feature values within each node.
    """
    ctes = [
        f"numbered as materialized (select row_number() over () as row_no, * from {relation})",
        f"cells as materialized (select * from {cells})",
        "at_0 as (select row_no, label, {'tree': tree, 'no': 1::bigint} as node from numbered)",
    ]
    for depth in range(max_depth + 1):
        split_input = f"(select * from at_{depth} join cells using (row_no) where {depth} < {max_depth})"
        ctes += [
            f"values_{depth} as materialized (from {in_node(split_input)})",
            f"""best_{depth} as materialized (
                select node, feature_no, feature, threshold, gain
                from {best_split_sql(threshold_scores_sql(f"values_{depth}", "node"), "node", gain_column)}
                where n > 10 and round(gain, 9) > {min_gain})""",
            f"""tested_{depth} as (
                select * from values_{depth} join best_{depth} using (node, feature_no, feature))""",
            f"""at_{depth + 1} as materialized (
                select row_no, label, {{'tree': node.tree, 'no': 2 * node.no + if(value <= threshold, 0, 1)}} as node
                from tested_{depth})""",
            f"""nodes_{depth} as (
                select node.tree, node.no as node_no, {depth} as depth, * from (
                    select node, sum(n)::bigint as n_rows, 1 - sum(n * n) / sum(n) ** 2 as impurity,
                        first(label order by n desc, label) as prediction
                    from (select node, label, count(*) as n from at_{depth} group by all) group by node)
                left join best_{depth} using (node)
                left join (
                    select node, list(distinct category order by category) as categories from tested_{depth}
                    where value <= threshold and category is not null group by node) using (node))""",
        ]
    levels = " union all ".join(f"from nodes_{depth}" for depth in range(max_depth + 1))
    return f"(with {', '.join(ctes)} {levels})"


def _rank_by_default_rate_sql(cells: str) -> str:
    """Encode each category as its rank by default rate within the node, so a threshold selects a prefix of them."""
    return f"""(
        select * exclude (rate) replace (
            if(category is null, value,
                dense_rank() over (partition by node, feature order by rate, category)) as value)
        from (select *, avg(label) over (partition by node, feature, category) as rate from {cells}))"""


_SCANS = f"(select *, 0 as tree from {LABELLED_SCANS})"
_UNPIVOTED_MEASURES = unpivot_sql(
    "numbered", MEASURES, "row_no, null::varchar as category"
)
_UNPIVOTED_BINNED_MEASURES = f"""(
    select * replace (if(isnan(value) is false, max(value) filter (not isnan(value)) over bin, null) as value)
    from {binned(_UNPIVOTED_MEASURES, 32)} window bin as (partition by feature, bin_no))"""
_UNPIVOTED_ACCOUNTS = f"""(
    select *, null as category from {unpivot_sql("numbered", ACCOUNT_NUMERIC, "row_no")}
    union all
    select row_no, feature_no + {len(ACCOUNT_NUMERIC)}, feature, null, value
    from {unpivot_sql("numbered", ACCOUNT_TEXT, "row_no", "varchar")})"""
_ACCOUNTS_BY_BRANCH = (
    f"(select * replace (null as branch), a.branch as tree from {LABELLED_ACCOUNTS} a)"
)
_VECTORS = "(select *, 0 as tree from embeddings where label is not null and embedding is not null)"
_UNPIVOTED_VECTORS = """(
    select row_no, feature_no::int as feature_no, feature_no as feature, embedding[feature_no + 1]::double as value,
        null::varchar as category
    from numbered, (select unnest(range(max(len(embedding)))) as feature_no from numbered))"""
_NODE_COLUMNS = "node_no, feature, threshold, gain, n_rows, prediction"
_MIXED_NODE_COLUMNS = """
    node_no, feature, if(categories is null, threshold, null) as threshold, categories, gain, n_rows, prediction"""
_FOLD_EXPR = "(scan_id % 5 + 5) % 5"

GINI_TREE = f"""
    select node_no, depth, feature, threshold, gain, n_rows, impurity, prediction
    from {_train_tree_sql(_SCANS, _UNPIVOTED_MEASURES, 5)}"""

GAIN_RATIO_TREE = f"select {_NODE_COLUMNS} from {_train_tree_sql(_SCANS, _UNPIVOTED_MEASURES, 5, 'gain_ratio')}"

BINNED_TREE = f"select {_NODE_COLUMNS} from {_train_tree_sql(_SCANS, _UNPIVOTED_BINNED_MEASURES, 10)}"

MIXED_TREE = f"""
    select {_MIXED_NODE_COLUMNS}
    from {_train_tree_sql(f"(select *, 0 as tree from {LABELLED_ACCOUNTS})", _UNPIVOTED_ACCOUNTS, 5, in_node=_rank_by_default_rate_sql)}"""

SCANNER_TREES = f"""
    select tree as scanner, {_NODE_COLUMNS}
    from {_train_tree_sql(f"(select *, scanner as tree from {LABELLED_SCANS})", _UNPIVOTED_MEASURES, 3)}"""

BRANCH_TREES = f"""
    select tree as branch, {_MIXED_NODE_COLUMNS}
    from {_train_tree_sql(_ACCOUNTS_BY_BRANCH, _UNPIVOTED_ACCOUNTS, 5, in_node=_rank_by_default_rate_sql)}"""

FOLD_METRICS = f"""
    with tree_nodes as materialized (
        select '' as model_name, tree::int as tree_no, node_no, feature, threshold, categories, prediction, n_rows as n
        from {_train_tree_sql(f"(from {LABELLED_SCANS}, range(5) folds(tree) where tree != {_FOLD_EXPR})", _UNPIVOTED_MEASURES, 5)})
    select tree_no as fold_no, n_train, n_rows as n_test, n_nodes,
        accuracy, weighted_precision, weighted_recall, weighted_f1
    from {weighted_metrics_sql(f"(from {decision_paths_sql(LABELLED_SCANS, 'true')} where feature is null and tree_no = {_FOLD_EXPR})", "tree_no")}
    join (select tree_no, max(n) as n_train, count(*)::int as n_nodes from tree_nodes group by all) using (tree_no)"""

VECTOR_TREE = f"""
    select node_no, feature_no, threshold, gain, n_rows, prediction
    from {_train_tree_sql(_VECTORS, _UNPIVOTED_VECTORS, 5, min_gain=0)}"""
