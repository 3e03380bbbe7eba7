"""Reference SQL of the CSV extract jobs, for checking them on DuckDB."""

from __future__ import annotations

from churnlab.sources.csv_lines import EXTRACT_COLUMNS, EXTRACT_HEADER, EXTRACT_TYPES

# Stated apart from the parser's own patterns, so that a wrong one shows.
_WHOLE_NUMBER = "[-+]?\\d+"
_NUMBER = "[-+]?(\\d+|\\d+\\.\\d*|\\.\\d+)"
_DAY = "\\d{4}-\\d\\d-\\d\\d"
_MOMENT = _DAY + " \\d\\d:\\d\\d:\\d\\d(\\.\\d+)?"

# One field of a well-formed line, after its comma.
_FIELD = ',("(?:[^"]|"")*"|[^,]*)'

_UNQUOTE = (
    "lambda x: case when length(x) >= 2 and starts_with(x, '\"') and ends_with(x, '\"')"
    " then replace(x[2:length(x) - 1], '\"\"', '\"') else x end"
)


def _fields(text: str) -> str:
    return f"list_transform(regexp_extract_all(',' || {text}, '{_FIELD}', 1), {_UNQUOTE})"


def _fits(v: str, kind: str) -> str:
    if kind == "int":
        return f"(regexp_full_match({v}, '{_WHOLE_NUMBER}') and try_cast({v} as integer) is not null)"
    if kind == "bigint":
        return f"(regexp_full_match({v}, '{_WHOLE_NUMBER}') and try_cast({v} as bigint) is not null)"
    if kind == "double":
        return f"(regexp_full_match({v}, '{_NUMBER}') or {v} = 'NaN')"
    if kind == "boolean":
        return f"lower({v}) in ('true', 'false')"
    if kind == "date":
        return f"(regexp_full_match({v}, '{_DAY}') and try_strptime({v}, '%Y-%m-%d') is not null)"
    if kind == "timestamp":
        return f"(regexp_full_match({v}, '{_MOMENT}') and try_cast({v} as timestamp) is not null)"
    return "true"


def _value(i: int) -> str:
    return f"nullif(fields[{i + 1}], '')"


_N = len(EXTRACT_COLUMNS)
_CHECKED = [(i, c) for i, c in enumerate(EXTRACT_COLUMNS) if EXTRACT_TYPES[c] != "string"]
_FIRST_BAD = "case " + " ".join(
    f"when {_value(i)} is not null and not {_fits(_value(i), EXTRACT_TYPES[c])} then '{c}'" for i, c in _CHECKED
) + " end"

_PARSED = f"""
with l as (select file_name, line_no, line, regexp_replace(line, '\\r$', '') as text from export_lines),
f as (select file_name, line_no, line, {_fields('text')} as fields from l where line_no <> 1 and text <> ''),
p as (
    select *, case when len(fields) <> {_N} then 'field_count'
                   when ({_FIRST_BAD}) is not null then 'bad_value' end as reason,
           case when len(fields) = {_N} then {_FIRST_BAD} end as first_bad_column
    from f
)
"""


def _typed(i: int, c: str) -> str:
    kind = EXTRACT_TYPES[c]
    target = {"int": "integer", "double": "double"}.get(kind)
    return f"cast({_value(i)} as {target}) as {c}" if target else f"{_value(i)} as {c}"


EXTRACT_CSV_IMPORT = _PARSED + (
    "select file_name as source_file, line_no, "
    + ", ".join(_typed(i, c) for i, c in enumerate(EXTRACT_COLUMNS))
    + " from p where reason is null"
)

EXTRACT_CSV_QUARANTINE = _PARSED + (
    "select file_name, line_no, line, reason, case when reason = 'bad_value' then first_bad_column end"
    " as first_bad_column from p where reason is not null"
)

_KINDS = ("int", "bigint", "double", "boolean", "date", "timestamp")
_NAMES = ", ".join(f"({i}, '{name}')" for i, name in enumerate(EXTRACT_HEADER.split(",")))

CSV_SCHEMA_INFERENCE = _PARSED + f""",
v as (
    select pos, fields[pos + 1] as v
    from p, range({_N}) as r(pos)
    where len(fields) = {_N} and fields[pos + 1] <> ''
),
flags as (
    select pos, {', '.join(f"bool_and({_fits('v', k)}) as {k}" for k in _KINDS)}
    from v group by pos
)
select (n.pos + 1)::integer as position, n.name as column_name,
       coalesce(case {' '.join(f"when {k} then '{k}'" for k in _KINDS)} end, 'string') as data_type
from (values {_NAMES}) as n(pos, name) left join flags on flags.pos = n.pos
"""
