"""Building blocks for the DuckDB statements that state what the jobs return.

Each job module keeps its own statement as a top-level ``*_SQL`` constant next
to its code; tests run the statement in DuckDB over the same Parquet tables and
compare.  These helpers spell the shared load rules once, in SQL.
"""

from __future__ import annotations

from trialkit.functions.statuses import LOADER_VALID_STATUSES, STATUS_MAPPING, TABLE_ALLOWED_STATUSES
from trialkit.functions.text import CSV_NULL_TOKENS, NULL_TOKENS
from trialkit.sources.tables import RAW_TEXT_COLUMNS


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


NULL_TOKENS_SQL = sql_list(NULL_TOKENS)
CSV_NULL_TOKENS_SQL = sql_list(CSV_NULL_TOKENS)
VALID_STATUSES_SQL = sql_list(LOADER_VALID_STATUSES)
ALLOWED_STATUSES_SQL = sql_list(TABLE_ALLOWED_STATUSES)

# Unicode white space (RE2 classes) plus the separator controls Python's strip removes.
WS_CLASS = r"[\p{Z}\t\n\x0b\f\r\x1c-\x1f\x{85}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def lenient_date_sql(expr: str) -> str:
    t = strip_sql(expr)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}$') THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE END"
    )


def strict_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"
    )


def map_status_sql(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} = '{k}' THEN '{v}'" for k, v in STATUS_MAPPING.items())
    return f"CASE {whens} ELSE {expr} END"


def pct_sql(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) = 0 THEN NULL ELSE ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 END"


def round1_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * ((20 * abs({num}) + ({den})) // (2 * ({den}))) / 10.0 END"


RAW_NULLED_SQL = (
    "SELECT record_id, extract_id, "
    + ", ".join(f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in RAW_TEXT_COLUMNS)
    + " FROM trial_records"
)


def key_sql(include_org: bool = True) -> str:
    org = "coalesce(organization_full_name, 'nan')" if include_org else "''"
    return (
        "substr(md5(concat_ws('|', coalesce(brief_title, 'nan'), coalesce(full_title, 'nan'), "
        f"{org}, coalesce(start_date, 'nan'))), 1, 16)"
    )


def loaded_ctes(include_org: bool = True, strict_dates: bool = False, strict_status: bool = False) -> str:
    """CTEs ``raw``, ``keyed``, ``studies`` (with record_id, extract_id, conditions), ``pairs``, ``dim``, ``links``."""
    date = strict_date_sql("start_date") if strict_dates else lenient_date_sql("start_date")
    keep = f"WHERE overall_status IN ({VALID_STATUSES_SQL})" if strict_status else ""
    tok = strip_sql("t.tok")
    return f"""
raw AS ({RAW_NULLED_SQL}),
keyed AS (SELECT *, {key_sql(include_org)} AS study_key FROM raw),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_key ORDER BY record_id) AS rn FROM keyed) WHERE rn = 1),
conformed AS (
  SELECT study_key, brief_title, full_title, organization_full_name AS org_name, organization_class AS org_class,
         responsible_party, {map_status_sql("overall_status")} AS overall_status, study_type, phases AS phase,
         {date} AS start_date, standard_age, primary_purpose, record_id, extract_id, conditions, enrollment
  FROM kept),
studies AS (SELECT * FROM conformed {keep}),
pairs AS (
  SELECT DISTINCT study_key, lower(s) AS condition_name FROM (
    SELECT study_key, {tok} AS s
    FROM (SELECT study_key, unnest(regexp_split_to_array(conditions, '[,|]')) AS tok FROM studies WHERE conditions IS NOT NULL) t)
  WHERE length(s) >= 3),
dim AS (SELECT row_number() OVER (ORDER BY condition_name) AS condition_id, condition_name
        FROM (SELECT DISTINCT condition_name FROM pairs)),
links AS (SELECT p.study_key, d.condition_id FROM pairs p JOIN dim d USING (condition_name))
"""


STUDY_COLUMNS_SQL = (
    "study_key, brief_title, full_title, org_name, org_class, responsible_party, overall_status, "
    "study_type, phase, start_date, standard_age, primary_purpose"
)
