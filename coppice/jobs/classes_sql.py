"""DuckDB reference queries for the class distribution jobs."""

from coppice.jobs.common_sql import LABELLED_SCANS, binned, unpivot_sql
from coppice.sources.tables import ACCOUNT_TEXT, MEASURES

_CATEGORIES = unpivot_sql(
    "credit_accounts", ACCOUNT_TEXT, "education, defaulted, next_payment", "varchar"
)

VARIETIES_PER_LOT = """
    select lot_id, variety, count(*) as n_rows, count(*) / sum(count(*)) over (partition by lot_id) as share
    from bean_scans join bean_labels using (scan_id) group by lot_id, variety"""

LOT_IMPURITY = f"""
    select lot_id, sum(n_rows)::bigint as n_rows, count(*)::int as n_classes, 1 - sum(share * share) as gini,
        0 - sum(share * log2(share)) as entropy
    from ({VARIETIES_PER_LOT}) group by lot_id"""

LOT_MAJORITY = f"""
    select lot_id, first(variety order by n_rows desc, variety) as majority, max(n_rows) as n_majority,
        sum(n_rows)::bigint as n_rows
    from ({VARIETIES_PER_LOT}) where variety is not null group by lot_id"""

BINS_BY_ENTROPY = f"""
    select *, row_number() over (partition by feature order by round(centroid, 9), bin_no)::int as bin_rank from (
        select feature, bin_no, count(*) as n_rows, entropy(label) as centroid
        from {binned(unpivot_sql(LABELLED_SCANS, MEASURES, "label"), 10)} group by all)"""

CATEGORIES_BY_DEFAULTS = f"""
    select *, row_number() over (partition by feature order by centroid, category)::int as bin_rank from (
        select feature, value as category, count(*) as n_rows, count(*) filter (defaulted = 1) as centroid
        from {_CATEGORIES} where value is not null group by all)"""

CATEGORIES_BY_NEXT_PAYMENT = f"""
    select *, row_number() over (partition by feature order by round(centroid, 6) nulls last, category)::int as bin_rank
    from (
        select feature, value as category, count(*) filter (isfinite(next_payment)) as n_known,
            avg(next_payment) filter (isfinite(next_payment)) as centroid
        from {_CATEGORIES} where value is not null group by all)"""

LISTED_BINS_BY_CENTROID = f"""
    with entries as (
        select rule_id, feature, unnest(categories) as category, generate_subscripts(categories, 1)::int as entry_no
        from split_rules where threshold is null and feature in {ACCOUNT_TEXT}),
    measured as (
        select rule_id, entry_no, category, count(value) as n_rows,
            coalesce(entropy(coalesce(education::varchar, '')) filter (value is not null), 0) as multi_class,
            (count(*) filter (defaulted = 1))::double as binary_class,
            avg(next_payment) filter (isfinite(next_payment)) as regression
        from entries left join {_CATEGORIES} c on c.feature = entries.feature and value = category group by all)
    select rule_id, kind, entry_no, category, n_rows, centroid,
        row_number() over (partition by rule_id, kind order by round(centroid, 6) nulls last, entry_no)::int as bin_rank
    from measured unpivot include nulls (centroid for kind in (multi_class, binary_class, regression))"""

DEFAULTERS_TWO_MONTHS_OVERDUE = """
    select account_id, credit_limit, bill_1, paid_1, occupation
    from credit_accounts where delay_1 = 2 and defaulted = 1"""
