"""DuckDB reference queries for the loading jobs."""

from coppice.jobs.common_sql import (
    LABELLED_SCANS,
    MEASURE_LIST,
    MEASURE_VECTOR,
    PARSED_REQUESTS,
)
from coppice.sources.tables import MEASURES

_CSV_COLUMNS = [*MEASURES, "variety"]
_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_NUMBER_PATTERN = r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_COMPLETE_LINES = f"""(
    select file_id, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
        lambda field: if(field like '"%', replace(field[2:-2], '""', '"'), field)) as fields
    from bean_csv_lines
    where regexp_full_match(line_text || ',', '({_FIELD_PATTERN},){{17}}') and line_text != '{",".join(_CSV_COLUMNS)}')"""

SCANS_WITH_LABELS = f"""
    select scan_id, {MEASURE_LIST}, variety as label from bean_scans left join bean_labels using (scan_id)"""

LABEL_COVERAGE = """
    select lot_id, count(s.scan_id) as n_rows,
        count(distinct s.scan_id) filter (variety is not null) as n_labelled,
        count(distinct s.scan_id) filter (l.scan_id is not null and variety is null) as n_blank,
        count(distinct s.scan_id) filter (l.scan_id is null) as n_unlabelled,
        count(*) filter (s.scan_id is null) as n_orphans
    from bean_scans s full join bean_labels l on s.scan_id = l.scan_id group by lot_id"""

FIRST_LABELLED_VECTORS = f"""
    select scan_id, label, {MEASURE_VECTOR} as features from {LABELLED_SCANS} order by scan_id limit 5"""

ALIGNED_SCANS_AND_LABELS = f"""
    select {MEASURE_LIST}, nullif(variety, '') as variety from bean_scans full join bean_labels using (scan_id)"""

CSV_RECORDS = f"""
    select file_id, {", ".join(f"try_cast(fields[{n}] as double) as {name}" for n, name in enumerate(MEASURES, 1))},
        nullif(fields[17], '') as variety
    from {_COMPLETE_LINES}
    where list_bool_and(list_transform(fields[1:16], lambda field: regexp_full_match(field, '{_NUMBER_PATTERN}|')))"""

CSV_COLUMN_TYPES = f"""
    select file_id, column_no::int as column_no, {_CSV_COLUMNS}[column_no] as column_name,
        count_if(field = '')::bigint as n_empty,
        case when bool_and(regexp_full_match(nullif(field, ''), '[+-]?\\d+')) then 'integer'
            when bool_and(regexp_full_match(nullif(field, ''), '{_NUMBER_PATTERN}')) then 'double'
            else 'string' end as inferred_type
    from (select file_id, unnest(fields) as field, unnest(range(1, 18)) as column_no from {_COMPLETE_LINES})
    group by file_id, column_no"""

REQUEST_VALIDITY = f"""
    select request_id,
        case when object is null then 'malformed' when len(lacking) = 0 then 'ok' else 'incomplete' end as status,
        if(object is null, null, lacking) as missing_features
    from (
        select *, list_filter([{", ".join(f"if({name} is null, '{name}', null)" for name in MEASURES)}],
            lambda name: name is not null) as lacking
        from {PARSED_REQUESTS})"""
