"""Reference SQL of the encoding and splitting jobs, for checking them on DuckDB.

Category indices are ``row_number() over (order by n desc, value) - 1``;
a column of k values gives the indicator list ``[j = index for j in 0..k-2]``;
features are the lists of the categorical columns in schema order followed
by the continuous values as doubles.
"""

from __future__ import annotations

from churnlab.plans.profiles_sql import (
    CLEAN_OFFERS,
    CLEAN_SUBSCRIBERS,
    OFFER_CONTINUOUS,
    OFFER_FLOATS,
    SUBSCRIBER_CONTINUOUS,
    SUBSCRIBER_FLOATS,
)

# Categorical features of the modelling tables in schema order, with their text
# form; ``{t}`` stands for an optional table qualifier.
SUBSCRIBER_FEATURES = [("state", "{t}state"), ("intl_plan", "{t}intl_plan"), ("vmail_plan", "{t}vmail_plan"),
                       ("is_prepaid", "cast({t}is_prepaid as varchar)")]
OFFER_FEATURES = [("offer_code", "{t}offer_code"), ("channel", "{t}channel"), ("plan_tier", "{t}plan_tier"),
                  ("is_business", "cast({t}is_business as varchar)"), ("currency", "{t}currency")]


def _ok(column: str, floats: list[str]) -> str:
    if column in floats:
        return f"{column} is not null and not isnan({column})"
    return f"{column} is not null"


def _rows_cte(target: str, cats, conts, floats) -> str:
    checks = [_ok(target, floats)] + [_ok(c, floats) for c, _ in cats] + [_ok(c, floats) for c in conts]
    return "rows as (select * from clean where " + " and ".join(checks) + ")"


def _index_cte(name: str, expr: str) -> str:
    return (
        f"ix_{name} as (select value, n, (row_number() over (order by n desc, value) - 1)::integer as i,"
        f" count(*) over () as k from (select {expr.format(t='')} as value, count(*) as n from rows group by 1))"
    )


def _modelling(clean: str, target: str, target_expr: str, cats, conts, floats) -> str:
    ctes = [clean, _rows_cte(target, cats, conts, floats), _index_cte("label", target_expr)]
    ctes += [_index_cte(name, expr) for name, expr in cats]
    return "with " + ",\n".join(ctes)


def _features(cats, conts) -> str:
    blocks = [
        f"list_transform(range(ix_{name}.k - 1), lambda j: case when j = ix_{name}.i then 1.0 else 0.0 end)::double[]"
        for name, _ in cats
    ]
    values = "[" + ", ".join(f"cast(rows.{c} as double)" for c in conts) + "]::double[]"
    return "list_concat(" + ", ".join(blocks + [values]) + ")"


def _joins(target_expr: str, cats) -> str:
    parts = [f"join ix_label on ix_label.value = {target_expr.format(t='rows.')}"]
    for name, expr in cats:
        parts.append(f"join ix_{name} on ix_{name}.value = {expr.format(t='rows.')}")
    return "\n".join(parts)


def _feature_table(clean, target, target_expr, id_column, id_text, cats, conts, floats, with_split=False) -> str:
    split = ""
    if with_split:
        split = (
            f", case when ('0x' || substr(md5('1234:' || coalesce({id_text}, 'null')), 1, 8))::bigint"
            " >= 3435973836 then 'test' else 'train' end as split"
        )
    return f"""
{_modelling(clean, target, target_expr, cats, conts, floats)}
select rows.{id_column}, ix_label.i::double as label, {_features(cats, conts)} as features{split}
from rows
{_joins(target_expr, cats)}
"""


CHURN_FEATURE_TABLE = _feature_table(
    CLEAN_SUBSCRIBERS, "churn", "{t}churn", "phone_number", "rows.phone_number",
    SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS,
)

CHURN_TRAIN_TEST_SPLIT = _feature_table(
    CLEAN_SUBSCRIBERS, "churn", "{t}churn", "phone_number", "rows.phone_number",
    SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS, with_split=True,
)

OFFER_FEATURE_TABLE = _feature_table(
    CLEAN_OFFERS, "responded", "cast({t}responded as varchar)", "account_id", "cast(rows.account_id as varchar)",
    OFFER_FEATURES, OFFER_CONTINUOUS, OFFER_FLOATS,
)

OFFER_TRAIN_TEST_SPLIT = _feature_table(
    CLEAN_OFFERS, "responded", "cast({t}responded as varchar)", "account_id", "cast(rows.account_id as varchar)",
    OFFER_FEATURES, OFFER_CONTINUOUS, OFFER_FLOATS, with_split=True,
)

SPLIT_SUMMARY = f"""
with s as ({CHURN_TRAIN_TEST_SPLIT}),
g as (select split, label, count(*) as count from s group by split, label)
select split, label, count, sum(count) over (partition by split) as split_total from g
"""

CATEGORY_INDEX = (
    _modelling(CLEAN_SUBSCRIBERS, "churn", "{t}churn", SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS)
    + "\n"
    + "\nunion all\n".join(
        f"select '{name}' as column_name, value, n, i as category_index,"
        f" case when i < k - 1 then i end as slot from ix_{name}"
        for name, _ in SUBSCRIBER_FEATURES
    )
)

LABEL_INDEX = (
    _modelling(CLEAN_SUBSCRIBERS, "churn", "{t}churn", SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS)
    + "\nselect value as churn, n, i::double as label from ix_label"
)

_CATS_UNION = "\nunion all\n".join(
    f"select {ordinal} as ord, '{name}' as column_name, value, i, k from ix_{name}"
    for ordinal, (name, _) in enumerate(SUBSCRIBER_FEATURES)
)
_CONT_VALUES = ", ".join(f"({j}, '{c}')" for j, c in enumerate(SUBSCRIBER_CONTINUOUS))

FEATURE_SLOT_NAMES = (
    _modelling(CLEAN_SUBSCRIBERS, "churn", "{t}churn", SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS)
    + f""",
cats as ({_CATS_UNION}),
widths as (select ord, column_name, max(k) - 1 as w from cats group by ord, column_name),
offs as (select ord, column_name, w,
                coalesce(sum(w) over (order by ord rows between unbounded preceding and 1 preceding), 0) as off
         from widths),
total as (select sum(w) as t from widths)
select (o.off + c.i)::integer as position, c.column_name || '_classVec_' || c.value as slot_name,
       c.column_name as source_column, c.value
from cats c join offs o on o.ord = c.ord where c.i < c.k - 1
union all
select (total.t + v.j)::integer, v.name, v.name, null from total, (values {_CONT_VALUES}) as v(j, name)
"""
)

ONE_HOT_BLOCKS = (
    _modelling(CLEAN_SUBSCRIBERS, "churn", "{t}churn", SUBSCRIBER_FEATURES, SUBSCRIBER_CONTINUOUS, SUBSCRIBER_FLOATS)
    + "\nselect rows.phone_number, "
    + ", ".join(
        f"list_transform(range(ix_{name}.k - 1), lambda j: case when j = ix_{name}.i then 1.0 else 0.0 end)::double[]"
        f" as {name}_vec"
        for name, _ in SUBSCRIBER_FEATURES
    )
    + "\nfrom rows\n"
    + _joins("{t}churn", SUBSCRIBER_FEATURES)
)

_CHECKED = ["churn"] + [c for c, _ in SUBSCRIBER_FEATURES] + SUBSCRIBER_CONTINUOUS


def _missing(c: str) -> str:
    if c in SUBSCRIBER_FLOATS:
        return f"({c} is null or isnan({c}))"
    return f"{c} is null"


INVALID_MODELLING_ROWS = f"""
with {CLEAN_SUBSCRIBERS},
flags as (
    select phone_number,
           case {' '.join(f"when {_missing(c)} then '{c}'" for c in _CHECKED)} end as first_invalid_column,
           ({' + '.join(f"case when {_missing(c)} then 1 else 0 end" for c in _CHECKED)})::integer as n_invalid
    from clean
)
select * from flags where n_invalid > 0
"""


def _sparse_features(cats, conts) -> str:
    """Size of the vector, and the positions and values of its entries other than 0."""
    starts = ["0"]
    for name, _ in cats:
        starts.append(f"{starts[-1]} + ix_{name}.k - 1")
    ones = ", ".join(f"case when ix_{name}.i < ix_{name}.k - 1 then {start} + ix_{name}.i end" for start, (name, _) in zip(starts, cats))
    places = ", ".join(f"case when rows.{c} <> 0 then {starts[-1]} + {i} end" for i, c in enumerate(conts))
    numbers = ", ".join(f"case when rows.{c} <> 0 then cast(rows.{c} as double) end" for c in conts)
    present = lambda items: f"list_filter([{items}], lambda x: x is not null)"
    return (
        f"{starts[-1]} + {len(conts)} as size, list_concat({present(ones)}, {present(places)}) as positions,"
        f" list_concat(list_transform({present(ones)}, lambda x: 1.0::double), {present(numbers)}) as entries"
    )


_OFFER_TEXTS = [("phone_number", "{t}phone_number"), *OFFER_FEATURES]
OFFER_ALL_STRING_FEATURES = f"""
{_modelling(CLEAN_OFFERS, "responded", "cast({t}responded as varchar)", _OFFER_TEXTS, OFFER_CONTINUOUS, OFFER_FLOATS)}
select rows.account_id, ix_label.i::double as label, {_sparse_features(_OFFER_TEXTS, OFFER_CONTINUOUS)}
from rows
{_joins("cast({t}responded as varchar)", _OFFER_TEXTS)}
"""
