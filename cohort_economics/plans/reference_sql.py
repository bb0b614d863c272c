"""Plain DuckDB SQL stating what the exactly defined queries return.

Each constant is one self-contained statement over views named like the input
tables. The SQL is written the direct way (windows with ROW_NUMBER, range joins to
calendars, a recursive CTE for the roll-forward) so that it checks the Spark
formulations rather than repeating them. Tests run both and compare.
"""

from __future__ import annotations


def _bins(scheme_after: list[tuple[str, str, float]]) -> str:
    before = [("A1", 0.01), ("A2", 0.02), ("A3", 0.03), ("B", 0.06), ("C", 0.09), ("D", 0.12), ("E", 0.18)]
    b = " ".join(f"WHEN risk_score < {v} THEN '{k}'" for k, v in before)
    a = " ".join(f"WHEN risk_score {op} {v} THEN '{k}'" for k, op, v in scheme_after)
    return (f"CASE WHEN risk_score IS NULL OR created IS NULL THEN 'NA' "
            f"WHEN created >= TIMESTAMP '2023-04-19 18:28:00' THEN (CASE {a} ELSE 'F' END) "
            f"ELSE (CASE {b} ELSE 'F' END) END")


_TAIL = [("B", "<=", 0.0315), ("C", "<=", 0.05), ("D", "<=", 0.07), ("E", "<=", 0.10)]
COST_BIN = _bins([("A1", "<=", 0.0033), ("A2", "<=", 0.0075), ("A3", "<=", 0.0135)] + _TAIL)
PROFIT_BIN = _bins([("A1", "<=", 0.0045), ("A2", "<=", 0.009), ("A3", "<=", 0.0135)] + _TAIL)
MIX_BIN = _bins([("A1", "<", 0.0033), ("A2", "<", 0.0075), ("A3", "<", 0.0135)] + _TAIL)


def _signups(name: str, countries: str, pool_au: bool) -> str:
    channel = ("CASE WHEN upper(trim(country)) = 'AU' AND channel_lvl_5 IN ('Google_Desktop', 'Google_Mobile') "
               "THEN 'Google' WHEN upper(trim(country)) = 'AU' AND channel_lvl_5 IN "
               "('Google_Desktop_Brand', 'Google_Mobile_Brand') THEN 'Google_Brand' ELSE channel_lvl_5 END"
               if pool_au else "channel_lvl_5")
    return f"""{name} AS (
  SELECT driver_id, signup_date, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
         channels, platform, country
  FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id
             ORDER BY prio, signup_date, tie, channels, platform NULLS LAST, country) AS rn
    FROM (
      SELECT driver_id, 0 AS prio, session_date AS signup_date, session_key AS tie,
             'Apple_Brand' AS channels, platform, 'US' AS country
      FROM signup_sessions
      WHERE paid_rank = 1 AND driver_id IS NOT NULL AND upper(trim(country_code)) = 'US'
        AND channel_name = 'Apple_Brand'
      UNION ALL
      SELECT driver_id, 1, signup_date, 0, {channel}, platform, upper(trim(country))
      FROM signup_attribution
      WHERE upper(trim(country)) IN ({countries}) AND channel_lvl_5 <> 'Unknown'
    ) c
  ) r WHERE rn = 1
)"""


US = _signups("us", "'US'", False)
GLOBAL = _signups("g", "'US', 'GB', 'CA', 'AU'", True)

RES = """res AS (SELECT DISTINCT * FROM reservations)"""
PROFIT = """profit AS (
  SELECT p.*, v.versions FROM (
    SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY loaded_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM reservation_profit)) p
  JOIN (SELECT reservation_id, count(DISTINCT loaded_at) AS versions FROM reservation_profit
        GROUP BY 1) v USING (reservation_id)
  WHERE rn = 1
)"""
PLATFORM = """plat AS (
  SELECT driver_id, max(platform) AS raw_platform,
         CASE WHEN max(platform) IN ('Android native', 'Desktop web', 'iOS native', 'Mobile web')
              THEN max(platform) ELSE 'Undefined' END AS platform
  FROM signup_attribution GROUP BY driver_id
)"""

US_SIGNUPS = f"WITH {US} SELECT * FROM us"
GLOBAL_SIGNUPS = f"WITH {GLOBAL} SELECT * FROM g"

SESSION_SIGNUPS = """
SELECT session_key, driver_id, session_date AS signup_date,
       CAST(date_trunc('month', session_date) AS DATE) AS signup_month,
       channel_name AS channels, platform, country_code AS country
FROM signup_sessions WHERE paid_rank = 1 AND driver_id IS NOT NULL
"""

RESOLVE_PLATFORM = f"WITH {PLATFORM} SELECT * FROM plat"

RISK_BINS = f"""
SELECT reservation_id, {COST_BIN} AS cost_bin, {PROFIT_BIN} AS profit_bin, {MIX_BIN} AS mix_bin
FROM (SELECT DISTINCT * FROM reservations)
"""

CHANNEL_HALO_PAIRS = "SELECT DISTINCT channel_lvl_5 AS channels, paid_halo FROM channel_halo"

LATEST_RESERVATION_PROFIT = f"""WITH {PROFIT}
SELECT reservation_id, loaded_at, gaap_net_revenue, partial_contribution_profit, protection_total,
       liability_total, customer_support, payment_processing, incidental_bad_debt, chargeback_plus_fee,
       valet, versions
FROM profit"""

_ACTIVATION = f"""{GLOBAL}, {RES},
trips AS (SELECT * FROM res WHERE is_ever_booked = 1 AND current_status NOT IN (2, 11)
          AND trip_start_ts IS NOT NULL),
fb AS (SELECT driver_id, reservation_id AS first_booking_id, CAST(created AS DATE) AS first_booking_date
       FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY created NULLS LAST, reservation_id) rn
             FROM trips) WHERE rn = 1),
ft AS (SELECT driver_id, reservation_id AS activation_id, CAST(trip_start_ts AS DATE) AS activation_date
       FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY trip_start_ts, reservation_id) rn
             FROM trips) WHERE rn = 1),
act AS (
  SELECT g.driver_id, g.signup_date, g.signup_month, g.channels, g.country, fb.first_booking_id,
         fb.first_booking_date, ft.activation_id, ft.activation_date,
         CAST(date_trunc('month', ft.activation_date) AS DATE) AS activation_month
  FROM g LEFT JOIN fb USING (driver_id) LEFT JOIN ft USING (driver_id))"""

CUSTOMER_ACTIVATION = f"WITH {_ACTIVATION} SELECT * FROM act"

_COHORT_ACTIVATIONS = """cact AS (
  SELECT country, channels, signup_month,
         CAST(datediff('day', signup_date, activation_date) // 30 + 1 AS INTEGER) AS increments_from_signup,
         count(DISTINCT driver_id) AS activations
  FROM act WHERE activation_date IS NOT NULL GROUP BY ALL)"""

COHORT_ACTIVATIONS = f"WITH {_ACTIVATION}, {_COHORT_ACTIVATIONS} SELECT * FROM cact"

_SIZES = f"""{GLOBAL},
halo AS (SELECT driver_id, channel_lvl_5 AS channels, avg(paid_halo) AS h
         FROM (SELECT DISTINCT driver_id, channel_lvl_5, paid_halo FROM signup_attribution) GROUP BY 1, 2),
sizes AS (SELECT country, channels, signup_month, count(DISTINCT driver_id) AS signups, avg(h) AS avg_halo
          FROM g LEFT JOIN halo USING (driver_id, channels) GROUP BY 1, 2, 3)"""

COHORT_SIZES = f"WITH {_SIZES} SELECT * FROM sizes"

COHORT_SEARCHES = f"""WITH {GLOBAL}
SELECT country, channels, signup_month, increments_from_signup, count(*) AS searches FROM (
  SELECT g.*, CAST(datediff('day', g.signup_date, s.session_date) // 30 + 1 AS INTEGER) AS increments_from_signup
  FROM g JOIN signup_sessions s USING (driver_id)
  WHERE s.search = 1 AND s.session_date >= g.signup_date AND s.session_date < DATE '2024-10-14')
WHERE signup_month + to_months(increments_from_signup - 1) < DATE '2024-10-01'
GROUP BY ALL"""

COHORT_MARKETING_COST = f"""WITH {_SIZES},
spend AS (SELECT upper(trim(country)) AS country, channel_lvl_5 AS channels, signup_month,
                 sum(calculated_marketing_cost) AS marketing_cost
          FROM marketing_spend GROUP BY 1, 2, 3)
SELECT s.country, s.channels, s.signup_month, s.signups, sp.marketing_cost,
       sp.marketing_cost / s.signups AS cost_per_signup
FROM sizes s LEFT JOIN spend sp USING (country, channels, signup_month)"""

COHORT_ACTIVATION_TRIANGLE = f"""WITH {_SIZES}, {_ACTIVATION.replace(GLOBAL + ', ', '')}, {_COHORT_ACTIVATIONS},
grid AS (SELECT s.country, s.channels, s.signup_month, s.signups, i AS increments_from_signup
         FROM sizes s CROSS JOIN range(1, 61) t(i))
SELECT grid.country, grid.channels, grid.signup_month, CAST(grid.increments_from_signup AS INTEGER)
         AS increments_from_signup, grid.signups, coalesce(c.activations, 0) AS activations,
       sum(coalesce(c.activations, 0)) OVER (PARTITION BY grid.country, grid.channels, grid.signup_month
           ORDER BY grid.increments_from_signup) AS accumulated_activations
FROM grid LEFT JOIN cact c USING (country, channels, signup_month, increments_from_signup)"""

_TRIPS = f"""{US}, {RES}, {PROFIT}, {PLATFORM},
claims AS (SELECT DISTINCT reservation_id, 1 AS is_claim FROM trip_claims WHERE paid_claims = 1),
te AS (
  SELECT r.reservation_id, r.driver_id, u.channels, u.signup_date, u.signup_month, pl.platform,
         {COST_BIN.replace('risk_score', 'r.risk_score').replace('created', 'r.created')} AS risk_bin,
         CAST(r.trip_end_ts AS DATE) AS trip_end_date,
         CAST(datediff('day', u.signup_date, CAST(r.trip_end_ts AS DATE)) // 30 + 1 AS INTEGER)
           AS increments_from_signup,
         r.paid_days, coalesce(c.is_claim, 0) AS is_claim,
         coalesce(p.gaap_net_revenue, 0) AS net_revenue,
         coalesce(p.partial_contribution_profit, 0) - 0.02 * coalesce(p.gaap_net_revenue, 0) AS contribution_profit,
         coalesce(r.gross_revenue_usd, 0) AS gross_revenue,
         coalesce(p.protection_total, 0) AS protection, coalesce(p.liability_total, 0) AS liability,
         coalesce(p.customer_support, 0) AS customer_support,
         coalesce(p.payment_processing, 0) AS payment_processing,
         coalesce(p.incidental_bad_debt, 0) AS incidental_bad_debt,
         coalesce(p.chargeback_plus_fee, 0) AS chargebacks, coalesce(p.valet, 0) AS valet,
         coalesce(p.protection_total, 0) + coalesce(p.liability_total, 0) + coalesce(p.customer_support, 0)
           + coalesce(p.payment_processing, 0) + coalesce(p.incidental_bad_debt, 0)
           + coalesce(p.chargeback_plus_fee, 0) + coalesce(p.valet, 0) AS total_costs
  FROM res r JOIN us u USING (driver_id) JOIN profit p USING (reservation_id)
  LEFT JOIN claims c USING (reservation_id) LEFT JOIN plat pl USING (driver_id)
  WHERE r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11)
    AND date_trunc('month', r.trip_start_ts) >= DATE '2017-01-01'
    AND date_trunc('month', r.trip_end_ts) <= DATE '2024-09-01'
    AND (u.channels <> 'Tiktok' OR u.signup_month >= DATE '2022-07-01'))"""

TRIP_ECONOMICS = f"WITH {_TRIPS} SELECT * FROM te"

CPD_ACTUALS = f"""WITH {_TRIPS}
SELECT channels, signup_month, increments_from_signup, count(*) AS reservations, sum(paid_days) AS paid_days,
       sum(total_costs) / nullif(sum(paid_days), 0) AS total_cost_per_day
FROM te WHERE signup_date <= trip_end_date GROUP BY ALL"""

CPD_ACTUALS_BY_RISK = f"""WITH {_TRIPS}
SELECT channels, signup_month, increments_from_signup, risk_bin, count(*) AS reservations,
       sum(paid_days) AS paid_days, sum(total_costs) / nullif(sum(paid_days), 0) AS total_cost_per_day
FROM te WHERE signup_date <= trip_end_date GROUP BY ALL"""

MONTHLY_COST_FACTS = f"""WITH {_TRIPS}
SELECT channels, platform, risk_bin, CAST(date_trunc('month', trip_end_date) AS DATE) AS trip_end_month,
       count(*) AS trips, sum(paid_days) AS paid_days, CAST(sum(is_claim) AS BIGINT) AS claims,
       sum(net_revenue) AS net_revenue, sum(contribution_profit) AS contribution_profit,
       sum(gross_revenue) AS gross_revenue, sum(protection) AS protection, sum(liability) AS liability,
       sum(customer_support) AS customer_support, sum(payment_processing) AS payment_processing,
       sum(incidental_bad_debt) AS incidental_bad_debt, sum(chargebacks) AS chargebacks, sum(valet) AS valet,
       sum(total_costs) AS total_costs
FROM te GROUP BY ALL"""

_MIX_TRIPS = f"""{US}, {RES},
mt AS (SELECT u.channels, CAST(date_trunc('month', r.trip_end_ts) AS DATE) AS trip_end_month,
              {MIX_BIN} AS monaco_bin, r.paid_days
       FROM res r JOIN us u USING (driver_id)
       WHERE r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11)
         AND date_trunc('month', r.trip_start_ts) >= DATE '2017-01-01'
         AND date_trunc('month', r.trip_end_ts) <= DATE '2024-09-01'),
mix AS (SELECT channels, trip_end_month, monaco_bin, sum(paid_days) AS paid_days FROM mt GROUP BY ALL),
rma AS (SELECT *, paid_days / nullif(sum(paid_days) OVER (PARTITION BY channels, trip_end_month), 0)
                  AS distribution_full FROM mix)"""

RISK_MIX_ACTUALS = f"WITH {_MIX_TRIPS} SELECT * FROM rma"

_SPREAD = f"""{RES}, {PROFIT},
spread AS (
  SELECT r.reservation_id, r.driver_id, CAST(d.day AS DATE) AS day, r.paid_days,
         CASE WHEN r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11) THEN 1 ELSE 0 END AS valid,
         p.gaap_net_revenue / r.paid_days AS net_revenue
  FROM res r JOIN profit p USING (reservation_id)
  JOIN (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS day) d
    ON d.day BETWEEN CAST(coalesce(r.trip_start_ts, r.current_start_ts) AS DATE)
                 AND CAST(coalesce(r.trip_start_ts, r.current_start_ts) AS DATE) + CAST(r.paid_days AS INTEGER) - 1
  WHERE r.paid_days >= 1)"""

TRIP_DAY_SPREAD = f"WITH {_SPREAD} SELECT * FROM spread"

_NRPD = f"""{US}, {_SPREAD},
nr AS (
  SELECT channels, month, increments_from_signup, CAST(sum(valid) AS DOUBLE) AS paid_days,
         sum(net_revenue) AS net_revenue, sum(valid / paid_days) AS data_volume,
         sum(net_revenue) / nullif(CAST(sum(valid) AS DOUBLE), 0) AS nrpd
  FROM (SELECT s.*, u.channels, CAST(datediff('day', u.signup_date, s.day) // 30 + 1 AS INTEGER)
                 AS increments_from_signup,
               CAST(u.signup_month + to_months(CAST(datediff('day', u.signup_date, s.day) // 30 AS INTEGER))
                    AS DATE) AS month
        FROM spread s JOIN us u USING (driver_id) WHERE s.day >= u.signup_month)
  WHERE month <= DATE '2024-09-01'
  GROUP BY ALL)"""

NRPD_ACTUALS = f"WITH {_NRPD} SELECT * FROM nr"

COHORT_REVENUE = f"""WITH {_ACTIVATION}, {_COHORT_ACTIVATIONS},
led AS (
  SELECT l.*, a.country, a.channels, a.signup_month, r.driver_id,
         (r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11)) AS valid,
         CAST(datediff('day', a.signup_date, l.date) // 30 + 1 AS INTEGER) AS increments_from_signup
  FROM revenue_ledger l JOIN res r USING (reservation_id) JOIN act a USING (driver_id)
  WHERE a.activation_date IS NOT NULL AND l.date >= a.activation_date AND l.date < DATE '2024-10-14'),
agg AS (
  SELECT country, channels, signup_month, increments_from_signup,
         sum(gross_revenue_usd) AS gross_revenue_usd,
         sum(CASE WHEN revenue_category IN ('rental_revenue', 'rental_revenue_discount', 'rental_revenue_boost')
                  THEN gross_revenue_usd ELSE 0 END) AS trip_revenue_usd,
         sum(host_payment_usd) AS host_earnings_usd, sum(net_revenue_usd) AS net_revenue_usd,
         sum(CASE WHEN valid AND revenue_category = 'rental_revenue' THEN booked_noc_days ELSE 0 END)
           AS booked_noc_days,
         sum(CASE WHEN valid AND revenue_category = 'rental_revenue' THEN paid_days ELSE 0 END) AS paid_days,
         sum(CASE WHEN valid AND revenue_category = 'rental_revenue' THEN gaap_trip_count ELSE 0 END) AS trips,
         count(DISTINCT CASE WHEN valid AND revenue_category = 'rental_revenue'
                             THEN CAST(reservation_id AS VARCHAR) || '|' || CAST(date AS VARCHAR) END) AS trip_days,
         count(DISTINCT CASE WHEN valid AND revenue_category = 'rental_revenue' THEN driver_id END) AS active_guests
  FROM led WHERE signup_month + to_months(increments_from_signup - 1) < DATE '2024-10-01'
  GROUP BY ALL)
SELECT agg.*, c.activations FROM agg LEFT JOIN cact c USING (country, channels, signup_month, increments_from_signup)"""

COHORT_COSTS = f"""WITH {_ACTIVATION}, {PROFIT},
rs AS (SELECT r.* EXCLUDE (country), a.country, a.channels, a.signup_month, a.signup_date,
              a.activation_date,
              p.protection_total, p.liability_total, p.customer_support, p.payment_processing,
              p.incidental_bad_debt, p.chargeback_plus_fee, p.valet AS valet_cost
       FROM res r JOIN act a USING (driver_id) JOIN profit p USING (reservation_id)
       WHERE a.activation_date IS NOT NULL AND r.paid_days <> 0),
days AS (
  SELECT rs.*, CAST(d.day AS DATE) AS day
  FROM rs JOIN (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS day) d
    ON (rs.current_status IN (2, 11) AND rs.modified IS NOT NULL AND d.day = CAST(rs.modified AS DATE))
    OR (NOT (rs.current_status IN (2, 11) AND rs.modified IS NOT NULL)
        AND d.day BETWEEN CAST(rs.current_start_ts AS DATE)
                      AND CAST(rs.current_start_ts AS DATE) + CAST(abs(rs.paid_days) AS INTEGER) - 1)),
inc AS (SELECT *, CAST(datediff('day', signup_date, day) // 30 + 1 AS INTEGER) AS increments_from_signup
        FROM days WHERE day >= activation_date AND day < DATE '2024-10-14')
SELECT country, channels, signup_month, increments_from_signup,
       sum(coalesce(protection_total, 0) / paid_days) AS protection_cost,
       sum(coalesce(liability_total, 0) / paid_days) AS cost_liability,
       sum(coalesce(customer_support, 0) / paid_days) AS customer_support_cost,
       sum(coalesce(payment_processing, 0) / paid_days) AS payment_processing_cost,
       sum(coalesce(incidental_bad_debt, 0) / paid_days) AS incidental_bad_debt,
       sum(coalesce(chargeback_plus_fee, 0) / paid_days) AS chargebacks,
       sum(coalesce(valet_cost, 0) / paid_days) AS valet,
       sum((coalesce(protection_total, 0) + coalesce(liability_total, 0) + coalesce(customer_support, 0)
            + coalesce(payment_processing, 0) + coalesce(incidental_bad_debt, 0)
            + coalesce(chargeback_plus_fee, 0) + coalesce(valet_cost, 0)) / paid_days) AS total_cost
FROM inc WHERE signup_month + to_months(increments_from_signup - 1) < DATE '2024-10-01'
GROUP BY ALL"""

STORED_PROFIT_FORECAST = """
SELECT channels, signup_month, sum(value) AS pcp_sum
FROM (SELECT DISTINCT * FROM forecast_store WHERE measure = 'pcp_per_signup_halo') GROUP BY ALL"""

STORED_TARGETS = "SELECT target_month, channels, issued_at, cps_target FROM target_tracker"

STORED_NRPD_FORECAST = """
SELECT forecast_month, channels, signup_month, month, increments_from_signup, value AS net_revenue_per_paid_day
FROM (SELECT DISTINCT * FROM forecast_store WHERE measure = 'stored_nrpd')"""

_LTR_ROWS = f"""{US},
lp AS (SELECT DISTINCT * FROM ltr_predictions
       WHERE run_id IN (SELECT run_id FROM model_runs WHERE model_kind = 'ltr' AND approved)),
lp2 AS (SELECT *, CAST(prediction_date AS DATE) AS pred_day FROM lp),
lp3 AS (SELECT * FROM lp2 WHERE pred_day IN (SELECT max(pred_day) FROM lp2 GROUP BY date_trunc('month', pred_day))),
lrows AS (SELECT lp3.*, u.channels,
                 CAST(date_trunc('month', pred_day) + INTERVAL 2 MONTH AS DATE) AS estimation_month,
                 CAST(days_since_first_trip_end // 28 AS INTEGER) AS month_since_first_trip
          FROM lp3 JOIN us u USING (driver_id)
          WHERE datediff('day', u.signup_date, pred_day) BETWEEN 30 AND 60),
lc AS (SELECT channels, estimation_month, month_since_first_trip, avg(ltr) AS ltr_per_activation,
              count(DISTINCT driver_id) AS guests FROM lrows GROUP BY ALL)"""

LTR_CURVE = f"WITH {_LTR_ROWS} SELECT * FROM lc"

_ACT_ROWS = """ap AS (SELECT DISTINCT * FROM activation_predictions
       WHERE model_version IN (SELECT run_id FROM model_runs WHERE model_kind = 'activation' AND approved)),
ap2 AS (SELECT *, CASE WHEN CAST(created AS DATE) IN (DATE '2021-10-01', DATE '2023-09-01')
                       THEN CAST(created AS DATE) - 1 ELSE CAST(created AS DATE) END AS pred_day FROM ap),
ap3 AS (SELECT * FROM ap2 WHERE pred_day IN (SELECT max(pred_day) FROM ap2 GROUP BY date_trunc('month', pred_day))
        AND pred_day_after_signup % 28 = 0 AND pred_day_after_signup <> 0 AND pred_p >= 0),
arows AS (SELECT ap3.*, u.channels,
                 CAST(date_trunc('month', pred_day) + INTERVAL 2 MONTH AS DATE) AS estimation_month,
                 CAST(pred_day_after_signup // 28 AS INTEGER) AS month_since_signup
          FROM ap3 JOIN us u USING (driver_id)
          WHERE datediff('day', u.signup_date, pred_day) BETWEEN 30 AND 60),
ac0 AS (SELECT channels, estimation_month, month_since_signup, count(DISTINCT driver_id) AS num_signups_activation,
               avg(pred_p) AS cumulative_activate_rate FROM arows GROUP BY ALL),
ac AS (SELECT *, CASE WHEN month_since_signup = 1 THEN cumulative_activate_rate
                      ELSE cumulative_activate_rate - lag(cumulative_activate_rate) OVER (
                           PARTITION BY channels, estimation_month ORDER BY month_since_signup) END
                 AS incremental_activate_rate FROM ac0)"""

ACTIVATION_CURVE = f"WITH {US}, {_ACT_ROWS} SELECT * FROM ac"

_CONV = f"""{_LTR_ROWS}, {_ACT_ROWS},
cv0 AS (SELECT ac.channels, ac.estimation_month, ac.month_since_signup + lc.month_since_first_trip - 1 AS t,
               sum(ac.incremental_activate_rate * lc.ltr_per_activation) AS c
        FROM ac JOIN lc USING (channels, estimation_month)
        WHERE ac.month_since_signup + lc.month_since_first_trip - 1 BETWEEN 1 AND 24 GROUP BY ALL),
cv AS (SELECT channels, estimation_month, CAST(t AS INTEGER) AS increments_from_signup,
              c AS cumulative_ltr_per_signup,
              c - coalesce(lag(c) OVER (PARTITION BY channels, estimation_month ORDER BY t), 0) AS ltr_per_signup
       FROM cv0 WHERE (channels, estimation_month, t) IN
             (SELECT (channels, estimation_month, month_since_signup) FROM ac)),
cov AS (SELECT l.channels, l.estimation_month, l.n AS num_signups_from_ltr, a.n AS num_signups_from_activation
        FROM (SELECT channels, estimation_month, count(DISTINCT driver_id) n FROM lrows GROUP BY ALL) l
        LEFT JOIN (SELECT channels, estimation_month, count(DISTINCT driver_id) n FROM arows GROUP BY ALL) a
        USING (channels, estimation_month)),
{RES}, {PROFIT},
firsts AS (SELECT driver_id, reservation_id, paid_days FROM (
             SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY trip_start_ts, reservation_id) rn
             FROM res WHERE is_ever_booked = 1 AND current_status NOT IN (2, 11) AND trip_start_ts IS NOT NULL)
           WHERE rn = 1),
ftn AS (SELECT s.channels, s.estimation_month, sum(p.gaap_net_revenue) AS gaap_net_revenue,
               sum(f.paid_days) AS paid_days,
               sum(p.gaap_net_revenue) / nullif(sum(f.paid_days), 0) AS net_revenue_per_day
        FROM (SELECT DISTINCT driver_id, channels, estimation_month FROM lrows) s
        LEFT JOIN (firsts f JOIN profit p USING (reservation_id)) USING (driver_id)
        GROUP BY ALL)"""

CONVOLVE_CURVES = f"WITH {_CONV} SELECT * FROM cv"
PREDICTION_COVERAGE = f"WITH {_CONV} SELECT * FROM cov"
FIRST_TRIP_NRPD = f"WITH {_CONV} SELECT * FROM ftn"

MODEL_PAID_DAYS_CURVE = f"""WITH {_CONV},
pd AS (SELECT cv.channels, cv.estimation_month, cv.increments_from_signup,
              cv.ltr_per_signup / nullif(ftn.net_revenue_per_day, 0) AS paid_days_per_signup
       FROM cv LEFT JOIN ftn USING (channels, estimation_month))
SELECT pd.channels, pd.estimation_month, pd.increments_from_signup, pd.paid_days_per_signup,
       CASE WHEN increments_from_signup = 1 THEN 1.0
            ELSE paid_days_per_signup / nullif(lag(paid_days_per_signup) OVER (
                 PARTITION BY channels, estimation_month ORDER BY increments_from_signup), 0) END AS ds_curve,
       cov.num_signups_from_ltr, cov.num_signups_from_activation
FROM pd LEFT JOIN cov USING (channels, estimation_month)"""

_ROLL = """fs AS (SELECT DISTINCT * FROM forecast_store WHERE forecast_month = DATE '2024-10-01'),
v AS (SELECT channels, signup_month, increments_from_signup AS t, avg(value) AS v, min(month) AS month
      FROM fs WHERE measure = 'stored_paid_days' GROUP BY ALL),
n AS (SELECT channels, signup_month, increments_from_signup AS t, avg(value) AS n
      FROM fs WHERE measure = 'stored_nrpd' GROUP BY ALL),
grid AS (SELECT c.channels, c.signup_month, CAST(i AS INTEGER) AS t
         FROM (SELECT DISTINCT channels, signup_month FROM v) c CROSS JOIN range(1, 13) r(i)),
s AS (SELECT g.channels, g.signup_month, g.t,
             CASE WHEN coalesce(v.month, CAST(g.signup_month + to_months(g.t - 1) AS DATE)) < DATE '2024-10-01'
                  THEN v.v ELSE 0 END AS p,
             CASE WHEN g.t = 1 THEN 1.0 ELSE n.n / nullif(n0.n, 0) END AS ratio
      FROM grid g
      LEFT JOIN v ON v.channels IS NOT DISTINCT FROM g.channels
                 AND v.signup_month IS NOT DISTINCT FROM g.signup_month AND v.t = g.t
      LEFT JOIN n ON n.channels IS NOT DISTINCT FROM g.channels
                 AND n.signup_month IS NOT DISTINCT FROM g.signup_month AND n.t = g.t
      LEFT JOIN n n0 ON n0.channels IS NOT DISTINCT FROM g.channels
                    AND n0.signup_month IS NOT DISTINCT FROM g.signup_month AND n0.t = g.t - 1),
k AS (SELECT channels, signup_month, min(t) AS k FROM s WHERE t >= 2 AND p = 0 GROUP BY ALL),
rec AS (
  SELECT s.channels, s.signup_month, s.t, s.p AS q
  FROM s JOIN k ON k.channels IS NOT DISTINCT FROM s.channels AND k.signup_month IS NOT DISTINCT FROM s.signup_month
  WHERE s.t = k.k - 1
  UNION ALL
  SELECT rec.channels, rec.signup_month, s.t, rec.q * s.ratio
  FROM rec JOIN s ON s.channels IS NOT DISTINCT FROM rec.channels
                 AND s.signup_month IS NOT DISTINCT FROM rec.signup_month AND s.t = rec.t + 1),
rolled AS (
  SELECT s.channels, s.signup_month, s.t AS increments_from_signup,
         CASE WHEN k.k IS NULL OR s.t < k.k THEN s.p ELSE rec.q END AS projected_paid_days
  FROM s
  LEFT JOIN k ON k.channels IS NOT DISTINCT FROM s.channels AND k.signup_month IS NOT DISTINCT FROM s.signup_month
  LEFT JOIN rec ON rec.channels IS NOT DISTINCT FROM s.channels
               AND rec.signup_month IS NOT DISTINCT FROM s.signup_month AND rec.t = s.t)"""

ROLL_FORWARD = f"WITH RECURSIVE {_ROLL} SELECT * FROM rolled"

_PAYBACK = ("'Apple', 'Apple_Brand', 'Google_Desktop', 'Google_Desktop_Brand', 'Google_Mobile', "
            "'Google_Mobile_Brand', 'Kayak_Desktop', 'Kayak_Desktop_Core', 'Kayak_Mobile_Core', 'Mediaalpha', "
            "'Expedia', 'Microsoft_Desktop', 'Microsoft_Desktop_Brand', 'Reddit', 'Moloco', "
            "'Kayak_Desktop_Compare', 'Google_Pmax', 'Kayak_Desktop_Carousel', 'Kayak_Mobile_Carousel', "
            "'Kayak_Afterclick', 'Facebook/IG_App', 'Facebook/IG_Web'")

_PPS = f"""{_ROLL},
p AS (SELECT channels, increments_from_signup, projected_paid_days FROM rolled
      WHERE signup_month = DATE '2024-09-01' AND channels IN ({_PAYBACK})),
st AS (SELECT DISTINCT * FROM forecast_store),
j AS (SELECT p.*, h.paid_halo, n.value AS nrpd_forecast_v2, c.value AS cost_per_day
      FROM p
      LEFT JOIN st n ON n.measure = 'nrpd_v2' AND n.forecast_month = DATE '2024-09-01'
           AND n.channels = p.channels AND n.increments_from_signup = p.increments_from_signup
      LEFT JOIN st c ON c.measure = 'cpd_v2' AND c.month = DATE '2024-09-01' AND c.channels = p.channels
      LEFT JOIN (SELECT DISTINCT channel_lvl_5, paid_halo FROM channel_halo) h ON h.channel_lvl_5 = p.channels),
pps AS (
  SELECT channels, increments_from_signup, paid_halo, projected_paid_days, nrpd_forecast_v2, cost_per_day,
         projected_paid_days * (0.98 * nrpd_forecast_v2 - cost_per_day) AS pcp_per_signup,
         projected_paid_days * (0.98 * nrpd_forecast_v2 - cost_per_day) * paid_halo AS pcp_per_signup_with_halo,
         projected_paid_days / nullif(sum(projected_paid_days) OVER (PARTITION BY channels), 0)
           AS projected_paid_days_ratio,
         nrpd_forecast_v2 * projected_paid_days
           / nullif(sum(projected_paid_days) OVER (PARTITION BY channels), 0) AS nrpd_forecast_v2_weighted
  FROM j)"""

PROFIT_PER_SIGNUP = f"WITH RECURSIVE {_PPS} SELECT * FROM pps"

TARGETS_FROM_PAID_DAYS = f"""WITH RECURSIVE {_PPS}
SELECT channels, coalesce(sum(nrpd_forecast_v2_weighted), 0) AS nrpd_forecast_v2_weighted,
       max(cost_per_day) AS cost_per_day, coalesce(sum(pcp_per_signup), 0) AS pcp_per_signup,
       coalesce(sum(pcp_per_signup_with_halo), 0) AS pcp_per_signup_with_halo
FROM pps GROUP BY channels"""


def _naive(table: str, keys: str, value: str, v1: str, v2: str) -> str:
    on = " AND ".join(f"b.{k.strip()} = a.{k.strip()}" for k in keys.split(","))
    return f"""SELECT a.*,
       (SELECT b.{value} FROM {table} b WHERE {on}
          AND b.forecast_month = CAST(a.forecast_month - INTERVAL 1 MONTH AS DATE)) AS {v1},
       (SELECT avg(b.{value}) FROM {table} b WHERE {on}
          AND b.forecast_month BETWEEN CAST(a.forecast_month - INTERVAL 3 MONTH AS DATE)
                                   AND CAST(a.forecast_month - INTERVAL 1 MONTH AS DATE)) AS {v2}
FROM {table} a"""


_NRPD_CMP = f"""{_NRPD},
nm AS (SELECT channels, month AS forecast_month, sum(net_revenue) / nullif(sum(paid_days), 0) AS w_nrpd_actual,
              sum(data_volume) AS data_volume_y
       FROM nr WHERE increments_from_signup BETWEEN 1 AND 12 GROUP BY ALL),
nc0 AS ({_naive('nm', 'channels', 'w_nrpd_actual', 'w_nrpd_forecast_v1', 'w_nrpd_forecast_v2')}),
ncmp AS (SELECT channels, forecast_month, w_nrpd_actual, w_nrpd_forecast_v1, w_nrpd_forecast_v2, data_volume_y,
                abs(w_nrpd_forecast_v1 - w_nrpd_actual) / nullif(abs(w_nrpd_actual), 0) AS MAPE_v1,
                abs(w_nrpd_forecast_v2 - w_nrpd_actual) / nullif(abs(w_nrpd_actual), 0) AS MAPE_v2 FROM nc0)"""

NRPD_COMPARISON = f"WITH {_NRPD_CMP} SELECT * FROM ncmp"

NRPD_SERIES = f"""WITH {_NRPD_CMP}
SELECT channels, forecast_month, series, value, data_volume_y FROM ncmp
UNPIVOT INCLUDE NULLS (value FOR series IN (w_nrpd_forecast_v2, w_nrpd_forecast_v1, w_nrpd_actual))"""

NRPD_ACCURACY = f"""WITH {_NRPD_CMP},
top AS (SELECT channels FROM ncmp GROUP BY channels ORDER BY avg(data_volume_y) DESC NULLS LAST, channels LIMIT 10)
SELECT 'top_10_channels' AS channels, '2024-01 ~ 2024-09' AS Period, avg(MAPE_v2) AS avg_MAPE_v2,
       avg(MAPE_v1) AS avg_MAPE_v1,
       (avg(MAPE_v1) - avg(MAPE_v2)) * 100 / nullif(avg(MAPE_v1), 0) AS pcnt_MAPE_improvement
FROM ncmp WHERE channels IN (SELECT channels FROM top)"""

_CPD_CMP = f"""{_TRIPS},
cm AS (SELECT channels, CAST(date_trunc('month', trip_end_date) AS DATE) AS forecast_month,
              sum(total_costs) / nullif(sum(paid_days), 0) AS w_cpd_actual, count(*) AS data_volume_y
       FROM te GROUP BY ALL),
cc0 AS ({_naive('cm', 'channels', 'w_cpd_actual', 'cpd_forecast_v1', 'cpd_forecast_v2')}),
ccmp AS (SELECT channels, forecast_month, w_cpd_actual, cpd_forecast_v1, cpd_forecast_v2, data_volume_y,
                abs(cpd_forecast_v1 - w_cpd_actual) / nullif(abs(w_cpd_actual), 0) AS MAPE_v1,
                abs(cpd_forecast_v2 - w_cpd_actual) / nullif(abs(w_cpd_actual), 0) AS MAPE_v2 FROM cc0)"""

CPD_COMPARISON = f"WITH {_CPD_CMP} SELECT * FROM ccmp"

CPD_SERIES = f"""WITH {_CPD_CMP}
SELECT channels, forecast_month, series, value, data_volume_y FROM ccmp
UNPIVOT INCLUDE NULLS (value FOR series IN (cpd_forecast_v2, cpd_forecast_v1, w_cpd_actual))"""

CPD_BY_RISK_SERIES = f"""WITH {_TRIPS},
cm AS (SELECT channels, CAST(date_trunc('month', trip_end_date) AS DATE) AS forecast_month,
              sum(total_costs) / nullif(sum(paid_days), 0) AS w_cpd_raw_actual, count(*) AS data_volume_y
       FROM te WHERE risk_bin = 'B' GROUP BY ALL),
c0 AS ({_naive('cm', 'channels', 'w_cpd_raw_actual', 'unused', 'cpd_raw_forecast')})
SELECT channels, forecast_month, series, value, data_volume_y
FROM (SELECT channels, forecast_month, cpd_raw_forecast, w_cpd_raw_actual, data_volume_y FROM c0)
UNPIVOT INCLUDE NULLS (value FOR series IN (cpd_raw_forecast, w_cpd_raw_actual))"""

_MIX_CMP = f"""{_MIX_TRIPS},
mb AS (SELECT channels, trip_end_month AS forecast_month, monaco_bin, distribution_full AS monaco_actual FROM rma),
mc0 AS ({_naive('mb', 'channels, monaco_bin', 'monaco_actual', 'monaco_forecast_v1', 'monaco_forecast_v2')}),
mcmp AS (SELECT channels, forecast_month, monaco_bin, monaco_actual, monaco_forecast_v1, monaco_forecast_v2,
                abs(monaco_forecast_v1 - monaco_actual) / nullif(abs(monaco_actual), 0) AS MAPE_v1,
                abs(monaco_forecast_v2 - monaco_actual) / nullif(abs(monaco_actual), 0) AS MAPE_v2 FROM mc0)"""

RISK_MIX_COMPARISON = f"WITH {_MIX_CMP} SELECT * FROM mcmp"

RISK_MIX_SERIES = f"""WITH {_MIX_CMP}
SELECT channels, forecast_month, series, value
FROM (SELECT channels, forecast_month, monaco_forecast_v2, monaco_forecast_v1, monaco_actual FROM mcmp
      WHERE monaco_bin = 'A1')
UNPIVOT INCLUDE NULLS (value FOR series IN (monaco_forecast_v2, monaco_forecast_v1, monaco_actual))"""

RISK_MIX_ACCURACY = f"""WITH {_MIX_CMP},
{_CPD_CMP.replace(US + ', ' + RES + ', ', '').replace(US + ', ', '')},
top AS (SELECT channels FROM ccmp WHERE forecast_month >= DATE '2024-01-01' GROUP BY channels
        ORDER BY avg(data_volume_y) DESC NULLS LAST, channels LIMIT 10),
rows AS (SELECT * FROM mcmp WHERE forecast_month >= DATE '2024-01-01' AND channels IN (SELECT channels FROM top)),
seg AS (SELECT 'All' AS Segments, MAPE_v1, MAPE_v2 FROM rows
        UNION ALL
        SELECT CASE WHEN monaco_bin IN ('A1', 'A2', 'A3') THEN 'A' ELSE monaco_bin END, MAPE_v1, MAPE_v2 FROM rows)
SELECT 'top_10_channels' AS channels, '2024-01 ~ 2024-09' AS Period, Segments, avg(MAPE_v2) AS avg_MAPE_v2,
       avg(MAPE_v1) AS avg_MAPE_v1,
       (avg(MAPE_v1) - avg(MAPE_v2)) * 100 / nullif(avg(MAPE_v1), 0) AS pcnt_MAPE_improvement
FROM seg GROUP BY Segments"""

_LOW = f"""{US}, {RES}, {PLATFORM},
lt AS (SELECT pl.platform, {COST_BIN.replace('risk_score', 'r.risk_score').replace('created', 'r.created')}
                AS bin, r.paid_days, CAST(date_trunc('month', r.trip_end_ts) AS DATE) AS trip_month
       FROM res r JOIN us u USING (driver_id) LEFT JOIN plat pl USING (driver_id)
       WHERE r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11)
         AND date_trunc('month', r.trip_start_ts) >= DATE '2017-01-01'
         AND date_trunc('month', r.trip_end_ts) <= DATE '2024-09-01'
         AND u.channels NOT IN ('Free_Google', 'Free_Microsoft', 'Free_Other')
         AND date_trunc('month', r.trip_end_ts) >= DATE '2022-01-01'),
lseg AS (SELECT 'all desktop' AS segment, * FROM lt WHERE platform = 'Desktop web'
          UNION ALL SELECT 'all mobile', * FROM lt WHERE platform = 'Mobile web'
          UNION ALL SELECT 'all app', * FROM lt WHERE platform IN ('Android native', 'iOS native')
          UNION ALL SELECT 'all paid', * FROM lt),
low AS (SELECT segment, trip_month,
               sum(CASE WHEN bin IN ('A1', 'A2', 'A3') THEN paid_days END) / nullif(sum(paid_days), 0) AS distribution
        FROM lseg GROUP BY ALL HAVING count(CASE WHEN bin IN ('A1', 'A2', 'A3') THEN 1 END) > 0)"""

LOW_RISK_SHARE = f"WITH {_LOW} SELECT * FROM low"

SEASONALITY_INDEX = f"""WITH {_LOW},
t AS (SELECT segment, trip_month AS forecast_month,
             CASE WHEN trip_month < DATE '2024-01-01' THEN DATE '2023-01-01' ELSE DATE '2024-01-01' END AS cut
      FROM low WHERE trip_month >= DATE '2023-01-01'),
s AS (SELECT t.segment, t.forecast_month, month(l.trip_month) AS cal, avg(l.distribution) AS s
      FROM t JOIN low l ON l.segment = t.segment AND l.trip_month < t.cut GROUP BY ALL)
SELECT t.segment, t.forecast_month,
       cur.s / nullif((SELECT avg(p.s) FROM s p WHERE p.segment = t.segment AND p.forecast_month = t.forecast_month
                       AND p.cal IN (((month(t.forecast_month) + 10) % 12) + 1, ((month(t.forecast_month) + 9) % 12) + 1,
                                     ((month(t.forecast_month) + 8) % 12) + 1)), 0) AS seasonality_index
FROM t LEFT JOIN s cur ON cur.segment = t.segment AND cur.forecast_month = t.forecast_month
     AND cur.cal = month(t.forecast_month)"""

ADJUST_RISK_MIX = f"""WITH {_MIX_TRIPS},
g AS (SELECT channels, trip_end_month, sum(CASE WHEN monaco_bin IN ('A1', 'A2', 'A3') THEN distribution_full END) AS a,
             count(CASE WHEN monaco_bin IN ('A1', 'A2', 'A3') THEN 1 END) AS n_low
      FROM rma GROUP BY ALL)
SELECT r.channels, CAST(r.trip_end_month + INTERVAL 1 MONTH AS DATE) AS forecast_month, r.monaco_bin,
       CASE WHEN r.monaco_bin IN ('A1', 'A2', 'A3') THEN r.distribution_full * 1.25
            WHEN g.n_low > 0 AND g.a <> 1 THEN r.distribution_full * (1 - g.a * 1.25) / (1 - g.a)
            ELSE 0 END AS distribution_final
FROM rma r JOIN g USING (channels, trip_end_month)"""

# The platform pool whose risk mix a channel follows, and the pool whose cost rates it gets.
_MIX_SEGMENT = """CASE
  WHEN channels IN ('Google_UAC_Android', 'Google_UAC_iOS', 'Tiktok', 'Apple', 'Snapchat') THEN 'all app'
  WHEN channels IN ('Google_Discovery', 'Google_Desktop', 'Google_Desktop_Brand', 'Microsoft_Desktop', 'Kayak_Desktop',
    'Kayak_Desktop_Core', 'Kayak_Desktop_Front_Door', 'Kayak_Desktop_Compare', 'Autorental_Desktop') THEN 'all desktop'
  WHEN channels IN ('Google_Mobile', 'Google_Mobile_Brand', 'Microsoft_Mobile', 'Kayak_Mobile', 'Kayak_Mobile_Core',
    'Kayak_Mobile_Front_Door', 'Autorental_Mobile', 'Hopper') THEN 'all mobile' ELSE 'all paid' END"""
_COST_SEGMENT = f"""CASE WHEN channels IN ('Google_Desktop', 'Google_Mobile') THEN channels
  WHEN channels IN ('Kayak_Carousel', 'Delta', 'Capital_One', 'Mediaalpha', 'Expedia') THEN 'all web'
  WHEN channels IN ('Free_Google', 'Free_Microsoft', 'Free_Other') THEN 'all free' ELSE {_MIX_SEGMENT} END"""
_FREE = "channels IN ('Free_Google', 'Free_Microsoft', 'Free_Other')"

# Cost per paid day over the trips that ended 11 to 4 months before each month, for every pool of trips.
_RATES = f"""{_TRIPS},
pools AS (SELECT CASE WHEN {_FREE} THEN 'all free' ELSE channels END AS segment, * FROM te
          UNION ALL SELECT 'all paid', * FROM te WHERE NOT {_FREE}
          UNION ALL SELECT 'all desktop', * FROM te WHERE platform = 'Desktop web'
          UNION ALL SELECT 'all mobile', * FROM te WHERE platform = 'Mobile web'
          UNION ALL SELECT 'all android', * FROM te WHERE platform = 'Android native'
          UNION ALL SELECT 'all ios', * FROM te WHERE platform = 'iOS native'
          UNION ALL SELECT 'all web', * FROM te WHERE platform IN ('Desktop web', 'Mobile web')
          UNION ALL SELECT 'all app', * FROM te WHERE platform IN ('Android native', 'iOS native')
          UNION ALL SELECT 'all google', * FROM te WHERE channels IN ('Google_Desktop', 'Google_Mobile')
          UNION ALL SELECT 'all', * FROM te),
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2024-10-02', INTERVAL 1 MONTH)),
monthly AS (SELECT segment, risk_bin AS monaco_bin, date_trunc('month', trip_end_date) AS ended, sum(paid_days) AS paid_days,
                   sum(protection) AS protection, sum(liability) AS liability, sum(customer_support) AS customer_support,
                   sum(payment_processing) AS payment_processing, sum(incidental_bad_debt) AS incidental_bad_debt,
                   sum(chargebacks) AS chargebacks FROM pools GROUP BY ALL),
rates AS (
  SELECT m.month, s.segment, s.monaco_bin,
         sum(protection) / nullif(sum(paid_days), 0) AS protection_per_day,
         sum(liability) / nullif(sum(paid_days), 0) AS liability_per_day,
         sum(customer_support) / nullif(sum(paid_days), 0) AS customer_support_cost_per_day,
         sum(payment_processing) / nullif(sum(paid_days), 0) AS payment_processing_hosting_per_day,
         sum(incidental_bad_debt) / nullif(sum(paid_days), 0) AS incidental_bad_debt_per_day,
         sum(chargebacks) / nullif(sum(paid_days), 0) AS chargebacks_per_day,
         sum(protection + liability + customer_support + payment_processing + incidental_bad_debt + chargebacks)
           / nullif(sum(paid_days), 0) AS total_cost_per_trip_day
  FROM (SELECT DISTINCT segment, monaco_bin FROM monthly) s CROSS JOIN months m
  LEFT JOIN monthly f ON f.segment = s.segment AND f.monaco_bin = s.monaco_bin
       AND f.ended BETWEEN m.month - INTERVAL 11 MONTH AND m.month - INTERVAL 4 MONTH
  GROUP BY ALL)"""

TRAILING_COST_RATES = f"WITH {_RATES} SELECT * FROM rates"

_CHANNEL_RATES = f"""{_RATES},
crates AS (SELECT c.*, r.* EXCLUDE (segment) FROM (SELECT DISTINCT channels, {_COST_SEGMENT} AS segment FROM us) c
           LEFT JOIN rates r USING (segment))"""

CPD_FORECAST_BY_RISK = f"WITH {_CHANNEL_RATES} SELECT * FROM crates"

# Paid channels' trips, the months' mix over three months, and the season's index up to the running month.
_MIX_FORECAST = f"""{_LOW.removeprefix(f'{US}, {RES}, {PLATFORM},')},
pt AS (SELECT u.channels, {COST_BIN.replace('risk_score', 'r.risk_score').replace('created', 'r.created')} AS monaco_bin,
              r.paid_days, CAST(date_trunc('month', r.trip_end_ts) AS DATE) AS trip_month
       FROM res r JOIN us u USING (driver_id)
       WHERE r.is_ever_booked = 1 AND r.current_status NOT IN (2, 11) AND NOT {_FREE}
         AND r.trip_start_ts >= DATE '2017-01-01' AND r.trip_end_ts < DATE '2024-10-01'),
ps AS (SELECT {_MIX_SEGMENT} AS segment, * FROM pt),
cal AS (SELECT segment, cut, month(trip_month) AS cal, avg(distribution) AS s
        FROM low JOIN (VALUES (DATE '2023-01-01'), (DATE '2024-01-01')) c(cut) ON trip_month < cut GROUP BY ALL),
due AS (SELECT DISTINCT segment, CAST(unnest([trip_month, DATE '2024-10-01']) AS DATE) AS forecast_month FROM low),
season AS (
  SELECT d.segment, d.forecast_month, max(s) FILTER (cal = month(d.forecast_month))
         / nullif(avg(s) FILTER ((month(d.forecast_month) - cal + 12) % 12 IN (1, 2, 3)), 0) AS seasonality_index
  FROM due d JOIN cal c ON c.segment = d.segment
       AND c.cut = CASE WHEN d.forecast_month < DATE '2024-01-01' THEN DATE '2023-01-01' ELSE DATE '2024-01-01' END
  WHERE d.forecast_month >= DATE '2023-01-01' GROUP BY ALL)"""


def _adjusted(mix: str, keys: str) -> str:
    """A mix with the columns s (share) and seasonality_index, adjusted for the season."""
    return f"""(SELECT *, CASE WHEN monaco_bin IN ('A1', 'A2', 'A3') THEN s * seasonality_index
      WHEN n_low > 0 AND a <> 1 THEN s * (1 - a * seasonality_index) / (1 - a) ELSE 0 END AS distribution_final
    FROM (SELECT *, sum(s) FILTER (monaco_bin IN ('A1', 'A2', 'A3')) OVER (PARTITION BY {keys}) AS a,
                 count(*) FILTER (monaco_bin IN ('A1', 'A2', 'A3')) OVER (PARTITION BY {keys}) AS n_low FROM {mix}))"""


_RISK_MIX_FORECAST = f"""{_MIX_FORECAST},
seen AS (SELECT DISTINCT segment, trip_month FROM ps),
roll AS (SELECT o.segment, o.trip_month, CAST(o.trip_month + INTERVAL 1 MONTH AS DATE) AS forecast_month, p.monaco_bin,
                sum(p.paid_days) / nullif(sum(sum(p.paid_days)) OVER (PARTITION BY o.segment, o.trip_month), 0) AS s
         FROM seen o JOIN ps p ON p.segment = o.segment AND p.trip_month BETWEEN o.trip_month - INTERVAL 2 MONTH AND o.trip_month
         GROUP BY o.segment, o.trip_month, p.monaco_bin),
seasonal AS (SELECT * FROM roll JOIN season USING (segment, forecast_month) WHERE seasonality_index IS NOT NULL),
rmf AS (SELECT c.channels, m.segment, trip_month, forecast_month, monaco_bin, s AS distribution, seasonality_index, distribution_final
        FROM {_adjusted('seasonal', 'segment, forecast_month')} m JOIN (SELECT DISTINCT channels, segment FROM ps) c USING (segment))"""

RISK_MIX_FORECAST = f"WITH {US}, {RES}, {PLATFORM}, {_RISK_MIX_FORECAST} SELECT * FROM rmf"

CPD_FORECAST = f"""WITH {_CHANNEL_RATES}, {_RISK_MIX_FORECAST}
SELECT m.channels, m.forecast_month,
       sum(distribution_final * total_cost_per_trip_day)
         / nullif(sum(distribution_final) FILTER (total_cost_per_trip_day IS NOT NULL), 0) AS cost_per_trip_day
FROM rmf m LEFT JOIN crates c ON c.channels = m.channels AND c.month = m.forecast_month AND c.monaco_bin = m.monaco_bin
GROUP BY ALL"""

ISSUE_MONTH_FORECAST = f"""WITH {_CHANNEL_RATES}, {_MIX_FORECAST},
days AS (SELECT segment, channels, monaco_bin, sum(paid_days) AS d FROM ps
         WHERE trip_month >= DATE '2024-07-01' AND channels IN (SELECT channels FROM ps WHERE trip_month = DATE '2024-09-01')
         GROUP BY ALL),
share AS (SELECT *, d / nullif(sum(d) OVER (PARTITION BY channels), 0) AS s FROM days
          LEFT JOIN (SELECT segment, seasonality_index FROM season WHERE forecast_month = DATE '2024-10-01') USING (segment))
SELECT DATE '2024-10-01' AS forecast_month, m.channels, m.monaco_bin AS risk_bin, distribution_final AS share,
       total_cost_per_trip_day AS cost_per_day
FROM {_adjusted('share', 'channels')} m
LEFT JOIN crates c ON c.channels = m.channels AND c.month = DATE '2024-10-01' AND c.monaco_bin = m.monaco_bin"""

REVENUE_RECONCILIATION = f"""WITH {RES}, {PROFIT},
led AS (SELECT reservation_id, coalesce(sum(net_revenue_usd), 0) AS ledger FROM revenue_ledger GROUP BY 1),
pro AS (SELECT reservation_id, coalesce(gaap_net_revenue, 0) AS profit FROM profit)
SELECT CAST(date_trunc('month', coalesce(trip_start_ts, current_start_ts)) AS DATE) AS trip_month, count(*) AS reservations,
       count(*) FILTER (profit IS NULL) AS ledger_only, count(*) FILTER (ledger IS NULL) AS profit_only,
       count(*) FILTER (abs(ledger - profit) > 0.005) AS different,
       sum(coalesce(ledger, 0)) AS ledger_net_revenue, sum(coalesce(profit, 0)) AS profit_net_revenue,
       sum(coalesce(ledger, 0)) - sum(coalesce(profit, 0)) AS difference
FROM led FULL JOIN pro USING (reservation_id) LEFT JOIN res USING (reservation_id) GROUP BY 1"""

INGEST_RESERVATIONS = """
SELECT DISTINCT reservation_id, driver_id, is_ever_booked, current_status, created, modified, trip_start_ts,
       trip_end_ts, current_start_ts, current_end_ts, paid_days, risk_score, upper(trim(country)) AS country,
       gross_revenue_usd
FROM reservations
WHERE created IS NOT NULL AND NOT coalesce(paid_days < 0, FALSE)
  AND NOT coalesce(trip_end_ts < trip_start_ts, FALSE)"""

INGEST_REVENUE_LEDGER = """
SELECT *, CAST(date_trunc('month', date) AS DATE) AS revenue_month FROM revenue_ledger
WHERE revenue_category IN ('rental_revenue', 'rental_revenue_discount', 'rental_revenue_boost',
                           'protection_revenue', 'refund')"""

STREAM_RESERVATION_CHANGES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reservation_id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM reservations)) WHERE rn = 1"""

COST_MATURITY = f"""WITH {RES},
ended AS (SELECT reservation_id, CAST(trip_end_ts AS DATE) AS end_day FROM res
          WHERE is_ever_booked = 1 AND current_status NOT IN (2, 11)
            AND CAST(trip_end_ts AS DATE) <= DATE '2024-10-15' - 360),
loads AS (SELECT reservation_id, end_day, loaded_at,
                 coalesce(protection_total, 0) + coalesce(liability_total, 0) + coalesce(customer_support, 0)
                 + coalesce(payment_processing, 0) + coalesce(incidental_bad_debt, 0)
                 + coalesce(chargeback_plus_fee, 0) + coalesce(valet, 0) AS cost
          FROM reservation_profit JOIN ended USING (reservation_id) WHERE loaded_at < TIMESTAMP '2024-10-15'),
final AS (SELECT * FROM loads
          QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY loaded_at DESC, cost DESC) = 1),
ages AS (SELECT CAST(range AS INTEGER) AS age_months FROM range(13)),
known AS (SELECT reservation_id, age_months, loaded_at, cost FROM loads, ages
          WHERE loaded_at < end_day + 30 * age_months
          QUALIFY row_number() OVER (PARTITION BY reservation_id, age_months ORDER BY loaded_at DESC, cost DESC) = 1)
SELECT age_months, count(f.reservation_id) AS trips, count(k.reservation_id) AS trips_loaded,
       count(*) FILTER (k.loaded_at = f.loaded_at AND k.cost = f.cost) AS trips_final,
       sum(coalesce(k.cost, 0)) / nullif(sum(f.cost), 0) AS known_share,
       sum(abs(coalesce(k.cost, 0) - f.cost)) / nullif(sum(f.cost), 0) AS error_share
FROM ages LEFT JOIN final f ON true LEFT JOIN known k USING (reservation_id, age_months)
GROUP BY age_months"""

MODEL_CALIBRATION = f"""WITH {_ACTIVATION}, {_LTR_ROWS}, {_ACT_ROWS}, {_SPREAD.removeprefix(RES + ', ')},
scored AS (
  SELECT 'activation' AS model, r.channels, month_since_signup AS age, pred_p AS predicted,
         CASE WHEN a.activation_date <= u.signup_date + 28 * month_since_signup THEN 1.0 ELSE 0.0 END AS observed
  FROM arows r JOIN us u USING (driver_id) LEFT JOIN act a USING (driver_id)
  WHERE u.signup_date + 28 * month_since_signup < DATE '2024-10-15'
  UNION ALL
  SELECT 'ltr', r.channels, month_since_first_trip, ltr,
         coalesce((SELECT sum(s.net_revenue) FROM spread s WHERE s.driver_id = r.driver_id
                   AND s.day <= CAST(t.trip_end_ts AS DATE) + r.days_since_first_trip_end), 0)
  FROM lrows r JOIN act a USING (driver_id) JOIN res t ON t.reservation_id = a.activation_id
  WHERE ltr IS NOT NULL AND CAST(t.trip_end_ts AS DATE) + r.days_since_first_trip_end < DATE '2024-10-15')
SELECT model, channels, age, count(*) AS predictions, avg(predicted) AS predicted_mean, avg(observed) AS observed_mean,
       avg(predicted) - avg(observed) AS bias
FROM scored GROUP BY ALL"""

# The stored forecasts of revenue and cost per day; those per cohort rest on the profit triangle.
STORED_RATE_BACKTEST = f"""WITH {_CPD_CMP}, {_NRPD.removeprefix(f'{US}, {RES}, {PROFIT},')},
stored AS (SELECT DISTINCT * FROM forecast_store WHERE coalesce(month >= forecast_month, true)),
pairs AS (
  SELECT s.measure, s.channels, s.value AS forecast, n.nrpd AS actual
  FROM stored s JOIN nr n USING (channels, month, increments_from_signup) WHERE measure IN ('nrpd_v2', 'stored_nrpd')
  UNION ALL
  SELECT s.measure, s.channels, s.value, c.w_cpd_actual
  FROM stored s JOIN ccmp c ON c.channels = s.channels AND c.forecast_month = s.month WHERE measure = 'cpd_v2')
SELECT measure, channels, count(*) AS pairs, avg(forecast) AS mean_forecast, avg(actual) AS mean_actual,
       avg(abs(forecast - actual) / abs(actual)) AS mape
FROM pairs WHERE forecast IS NOT NULL AND actual <> 0 GROUP BY ALL"""
