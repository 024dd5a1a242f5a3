"""DuckDB reference queries for the feature engineering jobs."""

from coppice.jobs.common_sql import binned, unpivot_sql
from coppice.sources.tables import (
    ACCOUNT_CONTINUOUS,
    ACCOUNT_NUMERIC,
    ACCOUNT_ORDERED,
    ACCOUNT_TEXT,
    MEASURES,
)

_TRAINING_ACCOUNTS = "(select * from credit_accounts where defaulted is not null)"
_NEW_ACCOUNTS = "(select * from credit_accounts where defaulted is null)"


def _decile_sql(name: str) -> str:
    return f"least(9, 10 * (rank() over (order by {name} nulls first) - 1) // greatest(count(*) over () - 1, 1))::int"


def _ordinal_index_sql(name: str) -> str:
    return (
        f"if({name} is null, null, dense_rank() over (order by {name} nulls last) - 1)"
    )


def _bitmask_sql(code: str) -> str:
    return f"if({code} <= 62, 1::bigint << least({code}, 62), null)"


def _scaled_columns_sql(name: str) -> str:
    min_expr = f"min({name}) over ()"
    max_expr = f"max({name}) over ()"
    return f"""
        if({min_expr} = {max_expr}, 0 * {name}, ({name} - avg({name}) over ()) / stddev_samp({name}) over ()) as {name}_z,
        if({min_expr} = {max_expr}, 0 * {name} + 0.5, ({name} - {min_expr}) / ({max_expr} - {min_expr})) as {name}_unit"""


MISSING_VALUE_COUNTS = f"""
    select scanner, feature, count(*) as n_rows, count(*) filter (value is null) as n_null,
        count(*) filter (isnan(value)) as n_nan
    from {unpivot_sql("bean_scans", MEASURES, "scanner")} group by all"""

FILLED_ACCOUNTS = f"""
    select account_id, {", ".join(f"coalesce({name}, 0) as {name}" for name in ACCOUNT_NUMERIC)},
        {", ".join(f"coalesce({name}, '0') as {name}" for name in ACCOUNT_TEXT)}, next_payment, defaulted
    from credit_accounts"""

MAJOR_AXIS_PERCENT_RANKS = """
    select scan_id, major_axis, percent_rank() over (order by major_axis nulls first) as pct_rank from bean_scans"""

PERIMETER_DECILES = f"select scan_id, perimeter, {_decile_sql('perimeter')} as perimeter_bin from bean_scans"

MEASURE_BINS = f"""
    select feature, bin_no, count(*) as n_rows, min(value) filter (not isnan(value)) as low,
        max(value) filter (not isnan(value)) as high
    from {binned(unpivot_sql("bean_scans", MEASURES), 32)} group by all"""

NEW_ACCOUNT_BINS = f"""
    select account_id, new.feature, coalesce(bin_no, 0) as bin_no
    from {unpivot_sql(_NEW_ACCOUNTS, ACCOUNT_CONTINUOUS, "account_id", "bigint")} new
    asof left join {binned(unpivot_sql(_TRAINING_ACCOUNTS, ACCOUNT_CONTINUOUS, as_type="bigint"), 10)} fitted
        on new.feature = fitted.feature and new.value >= fitted.value"""

ACCOUNT_BINS = f"""
    select account_id, {", ".join(f"{_decile_sql(name)} as {name}_bin" for name in ACCOUNT_CONTINUOUS)},
        {", ".join(f"{_ordinal_index_sql(name)}::int as {name}_bin" for name in ACCOUNT_ORDERED)},
        {", ".join(f"{_bitmask_sql(_ordinal_index_sql(name))} as {name}_bin" for name in ACCOUNT_TEXT if name != "branch")}
    from credit_accounts"""

CATEGORY_DICTIONARY = f"""
    select feature, category, code, {_bitmask_sql("code")} as mask, n_rows from (
        select feature, value as category, count(*) as n_rows,
            (row_number() over (partition by feature order by value) - 1)::int as code
        from {unpivot_sql("credit_accounts", ACCOUNT_TEXT, as_type="varchar")}
        where value is not null group by feature, value)"""

ORDERED_BINS = f"""
    select account_id, {_ordinal_index_sql("bill_1")} as bill_1_bin,
        case card_tier when 'basic' then 0 when 'silver' then 1 when 'gold' then 2 when 'onyx' then 3
        end as card_tier_bin
    from credit_accounts"""

LABEL_INDEXES = """
    select scan_id, variety, label_index from bean_labels left join (
        select variety, (row_number() over (order by count(*) desc, variety) - 1)::int as label_index
        from bean_labels where variety is not null group by variety) using (variety)"""

ONE_HOT_SLOTS = f"""
    with slots as (
        select feature_no, value, (row_number() over (order by feature_no, value) - 1)::int as slot
        from {unpivot_sql(_TRAINING_ACCOUNTS, ACCOUNT_TEXT, as_type="varchar")}
        where value is not null group by feature_no, value)
    select account_id, (select count(*)::int from slots) as n_slots,
        coalesce(list(slot order by slot) filter (slot is not null), []) as hot_slots
    from {unpivot_sql("credit_accounts", ACCOUNT_TEXT, "account_id", "varchar")} left join slots using (feature_no, value)
    group by account_id"""

SCALED_MEASURES = f"""
    select scan_id, {", ".join(map(_scaled_columns_sql, MEASURES))} from (
        select scan_id, {", ".join(f"if(isfinite({m}::double), {m}::double, null) as {m}" for m in MEASURES)}
        from bean_scans)"""
