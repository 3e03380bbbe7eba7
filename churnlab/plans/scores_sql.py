"""Reference SQL of the prediction-evaluation jobs, for checking them on DuckDB."""

from __future__ import annotations

_COUNTS = """
with d as (select distinct on (score_id) * from model_scores),
v as (select * from d where label in (0.0, 1.0) and prediction in (0.0, 1.0)),
c as (
    select config_id, model_name,
           count(*) filter (where label = 0 and prediction = 0) as n00,
           count(*) filter (where label = 0 and prediction = 1) as n01,
           count(*) filter (where label = 1 and prediction = 0) as n10,
           count(*) filter (where label = 1 and prediction = 1) as n11
    from v group by config_id, model_name
)
"""


def _pct(num: str, den: str) -> str:
    return f"round(case when ({den}) = 0 then null else 100.0 * ({num}) / ({den}) end, 2)"


ACCURACY = _pct("n00 + n11", "n00 + n01 + n10 + n11")
PRECISION = _pct("n00", "n00 + n10")
RECALL = _pct("n00", "n00 + n01")
AUC = (
    "round(100.0 * (case when n00 + n01 = 0 then null else n00::double / (n00 + n01) end"
    " + case when n10 + n11 = 0 then null else n11::double / (n10 + n11) end) / 2, 2)"
)

CONFUSION_MATRIX = _COUNTS + """
select config_id, model_name, 0.0 as label, 0.0 as prediction, n00 as n from c
union all select config_id, model_name, 0.0, 1.0, n01 from c
union all select config_id, model_name, 1.0, 0.0, n10 from c
union all select config_id, model_name, 1.0, 1.0, n11 from c
"""

PREDICTION_ACCURACY = _COUNTS + f"select config_id, model_name, {ACCURACY} as accuracy from c"
CLASS0_PRECISION = _COUNTS + f"select config_id, model_name, {PRECISION} as precision from c"
CLASS0_RECALL = _COUNTS + f"select config_id, model_name, {RECALL} as recall from c"
HARD_PREDICTION_AUC = _COUNTS + f"select config_id, model_name, {AUC} as auc from c"

CHURNER_PRECISION_RECALL = _COUNTS + (
    f"select config_id, model_name, {_pct('n11', 'n11 + n01')} as precision_1,"
    f" {_pct('n11', 'n11 + n10')} as recall_1 from c"
)

MODEL_SCORECARD = _COUNTS + (
    f"select config_id, model_name, n00 + n01 + n10 + n11 as n_rows, {ACCURACY} as accuracy,"
    f" {AUC} as auc, {PRECISION} as precision, {RECALL} as recall from c"
)

SCORED_MODEL_COMPARISON = _COUNTS + f"""
select config_id, model_name,
       case model_name when 'Logistic Regression' then 1 when 'Random Forest' then 2
                       when 'Support Vector Machine' then 3 when 'Gradient Boosting Machine' then 4 end as model_order,
       {ACCURACY} as accuracy, {AUC} as auc, {PRECISION} as precision, {RECALL} as recall
from c
"""

PROBABILITY_AUC = """
with d as (select distinct on (score_id) * from model_scores),
v as (select * from d where label in (0.0, 1.0) and prediction in (0.0, 1.0)),
models as (select distinct config_id, model_name from v),
g as (
    select config_id, model_name, probability,
           count(*) filter (where label = 1) as pos, count(*) filter (where label = 0) as neg
    from v where probability is not null and not isnan(probability) group by all
),
c as (
    select *, coalesce(sum(neg) over (partition by config_id, model_name order by probability
                                      rows between unbounded preceding and 1 preceding), 0) as neg_below
    from g
),
a as (
    select config_id, model_name,
           case when sum(pos) = 0 or sum(neg) = 0 then null
                else sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) end as score_auc
    from c group by config_id, model_name
)
select m.config_id, m.model_name, a.score_auc
from models m left join a on a.config_id = m.config_id and a.model_name = m.model_name
"""

SCORES_UPSERT = "select distinct on (score_id) * from model_scores"

_RANKED = """
with d as (select distinct on (score_id) * from model_scores),
v as (select * from d where label in (0.0, 1.0) and prediction in (0.0, 1.0)),
p as (select * from v where probability is not null and not isnan(probability))
"""

MODEL_SCORE_CALIBRATION = _RANKED + """
select config_id, model_name, b.bucket, count(*) as n, avg(probability) as mean_probability, avg(label) as churn_share
from p join (select range as bucket from range(10)) b
  on probability >= b.bucket / 10.0::double
 and (probability < (b.bucket + 1) / 10.0::double or (b.bucket = 9 and probability = 1.0))
group by all
"""

CHURNER_LIFT_BY_DECILE = _RANKED + """,
h as (
    select *, rank() over (partition by config_id, model_name order by probability desc) - 1 as higher,
           count(*) over (partition by config_id, model_name) as size,
           sum(label) over (partition by config_id, model_name) as all_churners
    from p
),
g as (
    select config_id, model_name, 1 + (10 * higher) // size as decile, any_value(size) as size,
           any_value(all_churners) as all_churners, count(*) as n, sum(label) as churners
    from h group by 1, 2, 3
)
select config_id, model_name, decile, n, churners,
       case when all_churners > 0
            then sum(churners) over (partition by config_id, model_name order by decile) / all_churners end as captured,
       case when all_churners > 0 then (churners / n) / (all_churners / size) end as lift
from g
"""

MODEL_DRIFT_BY_MONTH = _RANKED + """,
m as (
    select config_id, model_name, date_trunc('month', scored_at)::date as month, count(*) as n,
           round(100.0 * count(*) filter (where label = prediction) / count(*), 2) as accuracy,
           avg(label) as churn_share, avg(prediction) as predicted_share
    from v group by all
),
f as (select config_id, model_name, min(month) as first_month from m group by all),
q as (select config_id, model_name, date_trunc('month', scored_at)::date as month, probability from p),
pairs as (
    select q.*, 1 as here, 0 as base from q
    union all
    select m.config_id, m.model_name, m.month, q.probability, 0, 1
    from m join f using (config_id, model_name)
    join q on q.config_id = m.config_id and q.model_name = m.model_name and q.month = f.first_month
),
c as (
    select config_id, model_name, month,
           sum(here) over upto as here, sum(base) over upto as base,
           sum(here) over (partition by config_id, model_name, month) as all_here,
           sum(base) over (partition by config_id, model_name, month) as all_base
    from pairs
    window upto as (partition by config_id, model_name, month order by probability)
),
s as (
    select config_id, model_name, month,
           max(case when all_here > 0 and all_base > 0 then abs(here / all_here - base / all_base) end) as shift
    from c group by all
)
select m.*, s.shift as probability_shift from m left join s using (config_id, model_name, month)
"""

OFFER_OUTCOMES_BY_CHURN_RISK = """
with o as (select distinct on (account_id) * from offer_responses),
s as (select distinct on (score_id) * from model_scores where prediction in (0.0, 1.0)),
latest as (
    select o.account_id, arg_max(s.prediction, (s.scored_at, s.score_id)) as prediction
    from o join s on s.phone_number = o.phone_number and s.scored_at <= o.offered_at
    where o.phone_number <> '000-555-0100' group by all
)
select case prediction when 1.0 then 'churn' when 0.0 then 'stay' else 'unknown' end as risk, offer_code,
       count(*) as offers, count(responded) as answered, count(*) filter (where responded = 1) as taken,
       case when count(responded) > 0
            then count(*) filter (where responded = 1) / count(responded) end as take_share
from o left join latest using (account_id)
group by all
"""

PROBABILITY_AUC_INTERVAL = """
with d as (select distinct on (score_id) * from model_scores),
v as (select * from d where label in (0.0, 1.0) and prediction in (0.0, 1.0)),
models as (select distinct config_id, model_name from v),
r as (select config_id, model_name, label, probability from v where probability is not null and not isnan(probability)),
n as (select config_id, model_name, count(*) filter (where label = 1) as n1, count(*) filter (where label = 0) as n0 from r group by all),
g as (
    select config_id, model_name, probability, count(*) filter (where label = 1) as pos, count(*) filter (where label = 0) as neg
    from r group by all
),
c as (
    select *, sum(neg) over w - neg as neg_below, sum(pos) over w as pos_up_to
    from g window w as (partition by config_id, model_name order by probability)
),
f as (
    select r.config_id, r.model_name, r.label,
           case when r.label = 1 then (neg_below + 0.5 * neg) / nullif(n0, 0) else (n1 - pos_up_to + 0.5 * pos) / nullif(n1, 0) end as share
    from r join c using (config_id, model_name, probability) join n using (config_id, model_name)
),
s as (
    select config_id, model_name, avg(share) filter (where label = 1) as score_auc,
           var_samp(share) filter (where label = 1) as v1, var_samp(share) filter (where label = 0) as v0
    from f group by all
),
e as (select *, case when n1 > 1 and n0 > 1 then sqrt(v1 / n1 + v0 / n0) end as standard_error from s join n using (config_id, model_name))
select config_id, model_name, coalesce(n1, 0) as n1, coalesce(n0, 0) as n0, score_auc, standard_error,
       case when standard_error is not null then greatest(0, score_auc - 1.96 * standard_error) end as auc_low,
       case when standard_error is not null then least(1, score_auc + 1.96 * standard_error) end as auc_high
from models left join e using (config_id, model_name)
"""

RETENTION_CONTACT_LIST = """
with p as (
    select distinct on (phone_number) phone_number, score_id, probability, scored_at from model_scores
    where probability between 0 and 1 and not isnan(probability) and phone_number <> '000-555-0100'
    order by phone_number, scored_at desc, score_id desc
),
listed as (
    select * from p
    where not exists (select 1 from subscriber_churn s where s.phone_number = p.phone_number and s.churn = 'True.')
      and not exists (select 1 from offer_responses o where o.phone_number = p.phone_number and o.offered_at >= p.scored_at)
)
select rank() over (order by probability desc) as contact_rank, phone_number, score_id, probability, scored_at from listed
"""
