"""Reference SQL of the profiling jobs, for checking them on DuckDB.

Each constant is a complete query over views named after the tables. The SQL
states what each job returns in plain relational terms (no approximations),
so tests can compare the Spark plans with it row by row.
"""

from __future__ import annotations

# Continuous columns of the subscriber table, in table order.
SUBSCRIBER_CONTINUOUS = [
    "account_length", "area_code", "vmail_messages",
    "day_mins", "day_calls", "day_charge", "eve_mins", "eve_calls", "eve_charge",
    "night_mins", "night_calls", "night_charge", "intl_mins", "intl_calls", "intl_charge",
    "custserv_calls", "monthly_fee",
]
# Floating-point columns of the subscriber table (NaN counts as missing).
SUBSCRIBER_FLOATS = [
    "day_mins", "day_charge", "eve_mins", "eve_charge",
    "night_mins", "night_charge", "intl_mins", "intl_charge",
]
SUBSCRIBER_COLUMNS = [
    "phone_number", "state", "account_length", "area_code", "intl_plan", "vmail_plan", "vmail_messages",
    "day_mins", "day_calls", "day_charge", "eve_mins", "eve_calls", "eve_charge",
    "night_mins", "night_calls", "night_charge", "intl_mins", "intl_calls", "intl_charge",
    "custserv_calls", "monthly_fee", "is_prepaid", "activation_date", "snapshot_ts", "loaded_at",
    "notes", "churn",
]
SUBSCRIBER_CATEGORICAL = ["state", "intl_plan", "vmail_plan", "is_prepaid", "notes"]

OFFER_COLUMNS = [
    "account_id", "phone_number", "offer_code", "channel", "plan_tier", "tenure_months",
    "discount_pct", "monthly_spend", "is_business", "currency", "offered_at", "responded",
]
OFFER_CONTINUOUS = ["tenure_months", "discount_pct", "monthly_spend"]
OFFER_FLOATS = ["discount_pct"]
OFFER_CATEGORICAL = ["phone_number", "offer_code", "channel", "plan_tier", "is_business", "currency"]

PERCENTILE_LIST = "(1), (5), (10), (25), (50), (75), (85), (95), (99)"


def _missing(column: str, floats: list[str]) -> str:
    if column in floats:
        return f"({column} is null or isnan({column}))"
    return f"{column} is null"


def _clean_cte(table: str, columns: list[str], floats: list[str]) -> str:
    empty = " and ".join(_missing(c, floats) for c in columns)
    return f"clean as (select distinct * from {table} where not ({empty}))"


def _long_cte(columns: list[str]) -> str:
    parts = [f"select '{c}' as column_name, cast({c} as double) as v from clean" for c in columns]
    return "long as (" + " union all ".join(parts) + ")"


def _text_cte(columns: list[str]) -> str:
    parts = [f"select '{c}' as column_name, cast({c} as varchar) as value, {{target}} as cls from clean" for c in columns]
    return "cat as (" + " union all ".join(parts) + ")"


CLEAN_SUBSCRIBERS = _clean_cte("subscriber_churn", SUBSCRIBER_COLUMNS, SUBSCRIBER_FLOATS)
CLEAN_OFFERS = _clean_cte("offer_responses", OFFER_COLUMNS, OFFER_FLOATS)

_STATS_SELECT = """
select column_name,
       count(v) as total_obs,
       count(distinct v) + case when count(*) > count(v) then 1 else 0 end as unique_obs,
       count(*) filter (where v is null or isnan(v)) as missing_obs,
       min(v) as min, max(v) as max, avg(v) as average
from long group by column_name
"""

_PCT = f"""
ranked as (
    select column_name, v,
           row_number() over (partition by column_name order by v) as rn,
           count(*) over (partition by column_name) as n
    from long where v is not null and not isnan(v)
),
pcts as (
    select r.column_name, p.percentile, r.v as value
    from ranked r join (values {PERCENTILE_LIST}) as p(percentile)
      on r.rn = greatest(1, (p.percentile * r.n + 99) // 100)
)
"""


def _numeric_profile(clean: str, columns: list[str]) -> str:
    return f"""
with {clean}, {_long_cte(columns)},
stats as ({_STATS_SELECT}),
{_PCT}
select s.column_name, s.total_obs, s.unique_obs, s.missing_obs, s.min,
       max(case when percentile = 1 then value end) as pct_1,
       max(case when percentile = 5 then value end) as pct_5,
       max(case when percentile = 10 then value end) as pct_10,
       max(case when percentile = 25 then value end) as pct_25,
       max(case when percentile = 50 then value end) as median,
       s.average,
       max(case when percentile = 75 then value end) as pct_75,
       max(case when percentile = 85 then value end) as pct_85,
       max(case when percentile = 95 then value end) as pct_95,
       max(case when percentile = 99 then value end) as pct_99,
       s.max
from stats s left join pcts p on s.column_name = p.column_name
group by s.column_name, s.total_obs, s.unique_obs, s.missing_obs, s.min, s.average, s.max
"""


def _stat(columns: str) -> str:
    return f"with {CLEAN_SUBSCRIBERS}, {_long_cte(SUBSCRIBER_CONTINUOUS)}, stats as ({_STATS_SELECT}) select {columns} from stats"


def _categorical(clean: str, columns: list[str], target: str) -> str:
    return f"""
with {clean}, {_text_cte(columns).format(target=target)},
vals as (select distinct column_name, value from cat),
classes as (select distinct {target} as cls from clean),
counts as (select column_name, value, cls, count(*) as n from cat group by all)
select v.column_name, v.value, c.cls as {target}, coalesce(k.n, 0) as n
from vals v join classes c on true
left join counts k on k.column_name = v.column_name and k.value is not distinct from v.value
                   and k.cls is not distinct from c.cls
"""


def _class_rates(clean: str, target: str, id_column: str) -> str:
    return f"""
with {clean},
g as (select {target}, count(*) as count, count({id_column}) as ids from clean group by {target})
select {target}, count, count::double / (sum(ids) over ())::double as count_pct,
       cast(row_number() over (order by {target} desc nulls last) as integer) as class_order
from g
"""


LOAD_SUBSCRIBER_TABLE = "select * from subscriber_churn"

DUPLICATE_AUDIT = f"""
with {CLEAN_SUBSCRIBERS}
select (select count(*) from subscriber_churn) as total_before,
       (select count(*) from (select distinct * from subscriber_churn)) as distinct_before,
       (select count(*) from clean) as total_after,
       (select count(*) from clean) as distinct_after
"""

DROP_DUPLICATES = "select distinct * from subscriber_churn"

DROP_EMPTY_ROWS = "select * from subscriber_churn where not (" + " and ".join(
    _missing(c, SUBSCRIBER_FLOATS) for c in SUBSCRIBER_COLUMNS
) + ")"

CLEAN_TABLE = f"with {CLEAN_SUBSCRIBERS} select * from clean"

NON_NULL_COUNT = _stat("column_name, total_obs")
DISTINCT_COUNT = _stat("column_name, unique_obs")
MISSING_COUNT = _stat("column_name, missing_obs")
MIN_MAX = _stat("column_name, min, max")
COLUMN_MEANS = _stat("column_name, average")

EXACT_QUANTILES = f"""
with {CLEAN_SUBSCRIBERS}, {_long_cte(SUBSCRIBER_CONTINUOUS)}, {_PCT}
select column_name, percentile, value from pcts
"""

NUMERIC_PROFILE = _numeric_profile(CLEAN_SUBSCRIBERS, SUBSCRIBER_CONTINUOUS)
OFFER_NUMERIC_PROFILE = _numeric_profile(CLEAN_OFFERS, OFFER_CONTINUOUS)

TARGET_CLASSES = f"with {CLEAN_SUBSCRIBERS} select distinct churn from clean"

CLASS_MEANS = f"""
with {CLEAN_SUBSCRIBERS}, {_long_cte(SUBSCRIBER_CONTINUOUS).replace("from clean", ", churn from clean")}
select column_name, churn, avg(v) as average from long group by column_name, churn
"""

TARGET_CROSSTAB = f"""
with {CLEAN_SUBSCRIBERS},
vals as (select distinct intl_plan from clean),
classes as (select distinct churn from clean),
counts as (select intl_plan, churn, count(*) as n from clean group by all)
select v.intl_plan, c.churn, coalesce(k.n, 0) as n
from vals v join classes c on true
left join counts k on k.intl_plan is not distinct from v.intl_plan and k.churn is not distinct from c.churn
"""

CATEGORICAL_PROFILE = _categorical(CLEAN_SUBSCRIBERS, SUBSCRIBER_CATEGORICAL, "churn")
OFFER_CATEGORICAL_PROFILE = _categorical(CLEAN_OFFERS, OFFER_CATEGORICAL, "responded")

CLASS_COUNTS = f"with {CLEAN_SUBSCRIBERS} select churn, count(*) as n from clean group by churn"

CLASS_RATES = _class_rates(CLEAN_SUBSCRIBERS, "churn", "phone_number")
OFFER_CLASS_RATES = _class_rates(CLEAN_OFFERS, "responded", "account_id")

_NUMERIC_STATISTICS = [
    "total_obs", "unique_obs", "missing_obs", "min", "pct_1", "pct_5", "pct_10", "pct_25",
    "median", "average", "pct_75", "pct_85", "pct_95", "pct_99", "max",
]

CHURN_EDA_REPORTS = (
    f"with np as (select * from ({NUMERIC_PROFILE}))\n"
    + "\nunion all\n".join(
        f"select 'numeric' as report, column_name, null::varchar as value, null::varchar as churn,"
        f" '{s}' as statistic, {s}::double as number from np"
        for s in _NUMERIC_STATISTICS
    )
    + f"""
union all
select 'class_mean', column_name, null, churn, 'average', average from ({CLASS_MEANS})
union all
select 'categorical', column_name, value, churn, 'count', n::double from ({CATEGORICAL_PROFILE})
union all
select 'class_rate', null, null, churn, 'count', count::double from ({CLASS_RATES})
union all
select 'class_rate', null, null, churn, 'count_pct', count_pct from ({CLASS_RATES})
"""
)

_SPARK_TYPE = """case when data_type = 'VARCHAR' then 'string' when data_type = 'INTEGER' then 'int'
     when data_type = 'BIGINT' then 'bigint' when data_type = 'DOUBLE' then 'double'
     when data_type = 'BOOLEAN' then 'boolean' when data_type = 'DATE' then 'date'
     when data_type like 'TIMESTAMP%' then 'timestamp' else lower(replace(data_type, ' ', '')) end"""


def _columns(table: str) -> str:
    return (
        f"select ordinal_position::integer as position, column_name, {_SPARK_TYPE} as data_type"
        f" from information_schema.columns where table_name = '{table}'"
    )


def _roles(table: str, id_column: str, target: str) -> str:
    return f"""
with c as ({_columns(table)})
select position, column_name, data_type,
       case when column_name = '{id_column}' then 'id' when column_name = '{target}' then 'target'
            when data_type in ('string', 'boolean') then 'categorical'
            when data_type in ('int', 'bigint', 'double') or data_type like 'decimal%' then 'continuous'
            else 'unsupported' end as role
from c
"""


SCHEMA_REPORT = _columns("subscriber_churn")
COLUMN_ROLES = _roles("subscriber_churn", "phone_number", "churn")
OFFER_COLUMN_ROLES = _roles("offer_responses", "account_id", "responded")

OFFER_CLASS_MEANS = f"""
with {CLEAN_OFFERS}, {_long_cte(OFFER_CONTINUOUS).replace("from clean", ", responded from clean")}
select column_name, responded, avg(v) as average from long group by column_name, responded
"""

_TEXTS = ("phone_number", "state", "intl_plan", "vmail_plan", "notes")
FREQUENT_VALUES = f"""
with {CLEAN_SUBSCRIBERS},
texts as ({" union all ".join(f"select '{c}' as column_name, {c} as value from clean where {c} is not null" for c in _TEXTS)}),
counts as (select column_name, value, count(*) as n from texts group by column_name, value),
totals as (select column_name, count(*) as total from texts group by column_name)
select column_name, value, total, n from counts join totals using (column_name) where 100 * n >= total
"""


def _distinct_shares(table: str, clean: str, columns: list[str]) -> str:
    share = lambda c: f"select '{table}' as table_name, '{c}' as column_name, count(distinct {c}) as k, count(distinct {c}) / nullif(count({c}), 0) as share from clean"
    return f"with {clean} " + " union all ".join(map(share, columns))


#: Distinct values of each categorical column, and their exact share of its values.
DISTINCT_SHARES = f"""
select * from ({_distinct_shares("subscriber_churn", CLEAN_SUBSCRIBERS, ["state", "intl_plan", "vmail_plan", "is_prepaid", "notes"])})
union all
select * from ({_distinct_shares("offer_responses", CLEAN_OFFERS, ["phone_number", *OFFER_CATEGORICAL])})
"""


def _by_month(columns: list[str], kind: str) -> str:
    return " union all ".join(f"select '{c}' as column_name, month, cast({c} as {kind}) as v from m" for c in columns)


#: Values of each feature in each month against those of the first month, threshold by threshold or value by value.
FEATURE_DRIFT_BY_MONTH = f"""
with {CLEAN_SUBSCRIBERS},
m as (select *, date_trunc('month', snapshot_ts)::date as month from clean where snapshot_ts is not null),
months as (select month, min(month) over () as first_month, count(*) as n from m group by month),
numbers as ({_by_month(SUBSCRIBER_CONTINUOUS, "double")}),
texts as ({_by_month(SUBSCRIBER_CATEGORICAL[:-1], "varchar")}),
missing as (
    select column_name, month, count(*) filter (where v is null or isnan(v)) as missing from numbers group by all
    union all
    select column_name, month, count(*) filter (where v is null) from texts group by all
),
pairs as (
    select column_name, month, v, 1 as here, 0 as base from numbers where v is not null and not isnan(v)
    union all
    select column_name, months.month, v, 0, 1
    from numbers join months on numbers.month = first_month where v is not null and not isnan(v)
),
steps as (
    select column_name, month, sum(here) over upto as here, sum(base) over upto as base,
           sum(here) over whole as all_here, sum(base) over whole as all_base
    from pairs
    window upto as (partition by column_name, month order by v), whole as (partition by column_name, month)
),
counts as (select column_name, month, v, count(*) as n from texts where v is not null group by all),
shares as (select column_name, month, v, n / sum(n) over (partition by column_name, month) as share from counts),
both_shares as (
    select column_name, month, v, share as here, 0 as base from shares
    union all
    select column_name, months.month, v, 0, share from shares join months on shares.month = first_month
),
gaps as (select column_name, month, v, sum(here) as here, sum(base) as base from both_shares group by all),
shifts as (
    select column_name, month, max(case when all_here > 0 and all_base > 0 then abs(here / all_here - base / all_base) end) as shift
    from steps group by all
    union all
    select column_name, month, case when sum(here) > 0 and sum(base) > 0 then sum(abs(here - base)) / 2 end from gaps group by all
)
select column_name, month, n, missing / n as missing_share, shift
from missing join months using (month) left join shifts using (column_name, month)
"""
