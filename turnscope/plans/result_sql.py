"""DuckDB statements that state the results of the flight queries, for testing them.

Each statement runs over the input tables registered as views under their names. They share the
fact and score definitions below, written once in plain SQL.
"""

from __future__ import annotations

_FACTS = """
pax AS (
  SELECT company_id, flight_number, scheduled_departure_date_local AS d,
         COALESCE(SUM(total_pax), 0) AS passenger_count
  FROM bookings GROUP BY ALL),
bridge AS (
  SELECT DISTINCT record_locator, flight_number, scheduled_departure_date_local AS d
  FROM bookings
  WHERE record_locator IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL),
ssr AS (
  SELECT b.flight_number, b.d, COUNT(r.special_service_request) AS ssr_count
  FROM bridge b JOIN remarks r ON r.record_locator = b.record_locator GROUP BY ALL),
bag AS (
  SELECT company_id, flight_number, scheduled_departure_date_local AS d,
         COUNT(*) FILTER (WHERE lower(trim(bag_type)) IN ('transfer', 'hot transfer')) AS transfer_count,
         COUNT(*) FILTER (WHERE lower(trim(bag_type)) IN ('origin', 'checked')) AS origin_count,
         COUNT(bag_type) AS total_bags
  FROM bags GROUP BY ALL),
joined AS (
  SELECT f.*,
         CAST(COALESCE(p.passenger_count, 0) AS BIGINT) AS passenger_count,
         CAST(COALESCE(s.ssr_count, 0) AS BIGINT) AS ssr_count,
         CAST(COALESCE(g.transfer_count, 0) AS BIGINT) AS transfer_count,
         CAST(COALESCE(g.origin_count, 0) AS BIGINT) AS origin_count,
         CAST(COALESCE(g.total_bags, 0) AS BIGINT) AS total_bags
  FROM flights f
  LEFT JOIN pax p ON p.company_id = f.company_id AND p.flight_number = f.flight_number
                 AND p.d = f.scheduled_departure_date_local
  LEFT JOIN bag g ON g.company_id = f.company_id AND g.flight_number = f.flight_number
                 AND g.d = f.scheduled_departure_date_local
  LEFT JOIN ssr s ON s.flight_number = f.flight_number AND s.d = f.scheduled_departure_date_local),
facts AS (
  SELECT *,
         CASE WHEN COALESCE(total_seats, 1) = 0 THEN NULL
              ELSE CAST(passenger_count AS DOUBLE) / CAST(COALESCE(total_seats, 1) AS DOUBLE) END AS load_pct,
         CASE WHEN origin_count = 0 THEN CAST(transfer_count AS DOUBLE)
              ELSE CAST(transfer_count AS DOUBLE) / CAST(origin_count AS DOUBLE) END AS transfer_to_checked_ratio,
         minimum_turn_minutes - scheduled_ground_time_minutes AS ground_pressure,
         COALESCE(CAST(date_diff('microsecond', scheduled_departure_datetime_local, actual_departure_datetime_local)
                       AS DOUBLE) / CAST(60000000 AS DOUBLE), CAST(0 AS DOUBLE)) AS delay_minutes,
         CASE WHEN passenger_count = 0 THEN CAST(0 AS DOUBLE)
              ELSE CAST(ssr_count AS DOUBLE) / CAST(passenger_count AS DOUBLE) END AS ssr_per_pax
  FROM joined)"""

_FACT_COLUMNS = """company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code,
  fleet_type, passenger_count, ssr_count, transfer_count, origin_count, total_bags, load_pct,
  transfer_to_checked_ratio, ground_pressure, delay_minutes,
  CAST(delay_minutes > 0 AS INTEGER) AS late_departure, ssr_per_pax"""


def _norm(x: str, i: int) -> str:
    return (f"CASE WHEN {x} IS NULL OR hi{i} IS NULL OR hi{i} = lo{i} THEN CAST(0 AS DOUBLE) "
            f"ELSE LEAST(GREATEST(({x} - lo{i}) / (hi{i} - lo{i}), CAST(0 AS DOUBLE)), CAST(1 AS DOUBLE)) END")


_BASE_INPUTS = ("delay_pos", "ground_pressure_pos", "transfer_to_checked_ratio", "ssr_per_pax", "load_pct")
_BASE_WEIGHTS = ("0.20", "0.20", "0.15", "0.15", "0.10")

_SCORED = _FACTS + """,
pos AS (
  SELECT *, GREATEST(delay_minutes, CAST(0 AS DOUBLE)) AS delay_pos,
         GREATEST(COALESCE(ground_pressure, CAST(0 AS DOUBLE)), CAST(0 AS DOUBLE)) AS ground_pressure_pos
  FROM facts),
bounds AS (
  SELECT scheduled_departure_date_local AS bd, COUNT(*) AS flights_per_day, """ + ", ".join(
    f"MIN({c}) AS lo{i}, MAX({c}) AS hi{i}" for i, c in enumerate(_BASE_INPUTS)) + """
  FROM pos GROUP BY 1),
weighted AS (
  SELECT pos.*, bounds.flights_per_day, """ + " + ".join(
    f"CAST({w} AS DOUBLE) * ({_norm(c, i)})" for i, (c, w) in enumerate(zip(_BASE_INPUTS, _BASE_WEIGHTS))) + """
         AS difficulty_score
  FROM pos JOIN bounds ON bounds.bd = pos.scheduled_departure_date_local),
distinct_scores AS (
  SELECT DISTINCT scheduled_departure_date_local AS rd, difficulty_score AS rs FROM weighted),
tie_starts AS (
  SELECT rd, rs,
         CASE WHEN LAG(rs) OVER (PARTITION BY rd ORDER BY rs DESC) IS NULL
                OR LAG(rs) OVER (PARTITION BY rd ORDER BY rs DESC) - rs > 1e-12 THEN 1 ELSE 0 END AS st
  FROM distinct_scores),
tie_ranks AS (
  SELECT rd, rs, SUM(st) OVER (PARTITION BY rd ORDER BY rs DESC ROWS UNBOUNDED PRECEDING) AS r FROM tie_starts),
ranked AS (
  SELECT weighted.*, CAST(tie_ranks.r AS INTEGER) AS daily_rank
  FROM weighted JOIN tie_ranks ON tie_ranks.rd = weighted.scheduled_departure_date_local
                               AND tie_ranks.rs = weighted.difficulty_score),
scored AS (
  SELECT *, CAST(daily_rank AS DOUBLE) / CAST(flights_per_day AS DOUBLE) AS daily_percentile,
         CASE WHEN CAST(daily_rank AS DOUBLE) / flights_per_day <= 0.33 THEN 'Difficult'
              WHEN CAST(daily_rank AS DOUBLE) / flights_per_day <= 0.66 THEN 'Medium' ELSE 'Easy' END
           AS difficulty_classification
  FROM ranked)"""


def _with(body: str, ctes: str = _SCORED) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


PASSENGERS_PER_FLIGHT_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       CAST(COALESCE(SUM(total_pax), 0) AS BIGINT) AS passenger_count
FROM bookings
WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
GROUP BY ALL"""

BOOKING_FLIGHT_BRIDGE_SQL = """
SELECT DISTINCT record_locator, flight_number, scheduled_departure_date_local
FROM bookings
WHERE record_locator IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL"""

SSR_PER_FLIGHT_SQL = _with("""
SELECT flight_number, d AS scheduled_departure_date_local, CAST(ssr_count AS BIGINT) AS ssr_count FROM ssr""", _FACTS)

BAG_COUNTS_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local,
       CAST(COUNT(*) FILTER (WHERE lower(trim(bag_type)) IN ('transfer', 'hot transfer')) AS BIGINT) AS transfer_count,
       CAST(COUNT(*) FILTER (WHERE lower(trim(bag_type)) IN ('origin', 'checked')) AS BIGINT) AS origin_count,
       CAST(COUNT(bag_type) AS BIGINT) AS total_bags
FROM bags
WHERE company_id IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure_date_local IS NOT NULL
GROUP BY ALL"""

FLIGHT_FACTS_SQL = _with(f"SELECT {_FACT_COLUMNS} FROM facts", _FACTS)

SCORE_FLIGHTS_BASE_SQL = _with("""
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code,
       difficulty_score, daily_rank, CAST(flights_per_day AS BIGINT) AS flights_per_day, daily_percentile,
       difficulty_classification
FROM scored""")

DESTINATION_DIFFICULTY_SQL = _with("""
SELECT scheduled_arrival_station_code,
       round_even(AVG(difficulty_score), 3) AS avg_difficulty,
       CAST(COUNT(*) AS BIGINT) AS flight_count,
       round_even(AVG(delay_minutes), 3) AS avg_delay,
       round_even(AVG(ground_pressure), 3) AS avg_ground_pressure,
       round_even(AVG(load_pct), 3) AS avg_load,
       round_even(AVG(ssr_per_pax), 3) AS avg_ssr_per_pax,
       round_even(AVG(transfer_to_checked_ratio), 3) AS avg_transfer_ratio
FROM scored WHERE scheduled_arrival_station_code IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 10
ORDER BY avg_difficulty DESC, scheduled_arrival_station_code""")

DAILY_TREND_SQL = _with("""
SELECT scheduled_departure_date_local, AVG(difficulty_score) AS avg_difficulty, CAST(COUNT(*) AS BIGINT) AS flights
FROM scored GROUP BY 1 ORDER BY 1""")

DELAY_SUMMARY_SQL = """
SELECT AVG(CAST(date_diff('microsecond', scheduled_departure_datetime_local, actual_departure_datetime_local) AS DOUBLE)
           / CAST(60000000 AS DOUBLE)) AS avg_delay_minutes,
       100.0 * COUNT(*) FILTER (WHERE date_diff('microsecond', scheduled_departure_datetime_local,
                                                actual_departure_datetime_local) > 0) / COUNT(*) AS pct_late,
       CAST(COUNT(*) AS BIGINT) AS flights
FROM flights"""

KPI_SUMMARY_SQL = _with("""
SELECT CAST(COUNT(*) AS BIGINT) AS flights,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT scheduled_departure_date_local) AS flights_per_day,
       100.0 * COUNT(*) FILTER (WHERE delay_minutes <= 0) / COUNT(*) AS on_time_pct,
       CAST(COUNT(*) FILTER (WHERE delay_minutes > 0) AS BIGINT) AS delayed_flights,
       CAST(COUNT(*) FILTER (WHERE difficulty_classification = 'Difficult') AS BIGINT) AS difficult_flights,
       100.0 * COUNT(*) FILTER (WHERE difficulty_classification = 'Difficult') / COUNT(*) AS difficult_pct,
       AVG(delay_minutes) AS avg_delay,
       SUM(delay_minutes) / 60.0 AS total_delay_hours
FROM scored""")

DELAY_BANDS_SQL = _with("""
SELECT band, CAST(flights AS BIGINT) AS flights, 100.0 * flights / total AS share_pct FROM (
  SELECT 'on_time' AS band, COUNT(*) FILTER (WHERE delay_minutes <= 0) AS flights, COUNT(*) AS total FROM facts
  UNION ALL SELECT 'minor', COUNT(*) FILTER (WHERE delay_minutes > 0 AND delay_minutes <= 15), COUNT(*) FROM facts
  UNION ALL SELECT 'moderate', COUNT(*) FILTER (WHERE delay_minutes > 15 AND delay_minutes <= 30), COUNT(*) FROM facts
  UNION ALL SELECT 'severe', COUNT(*) FILTER (WHERE delay_minutes > 30), COUNT(*) FROM facts)""", _FACTS)

GROUND_BANDS_SQL = _with("""
SELECT band, CAST(flights AS BIGINT) AS flights, 100.0 * flights / total AS share_pct FROM (
  SELECT 'adequate' AS band, COUNT(*) FILTER (WHERE ground_pressure <= -10) AS flights, COUNT(*) AS total FROM facts
  UNION ALL SELECT 'tight', COUNT(*) FILTER (WHERE ground_pressure > -10 AND ground_pressure <= 0), COUNT(*) FROM facts
  UNION ALL SELECT 'critical', COUNT(*) FILTER (WHERE ground_pressure > 0), COUNT(*) FROM facts)""", _FACTS)

CLASS_DISTRIBUTION_SQL = _with("""
SELECT difficulty_classification, CAST(COUNT(*) AS BIGINT) AS flights FROM scored GROUP BY 1""")

PRIORITY_TIERS_SQL = _with("""
SELECT CAST(COUNT(*) FILTER (WHERE difficulty_score > 0.4) AS BIGINT) AS high_priority,
       CAST(COUNT(*) FILTER (WHERE difficulty_score >= 0.2 AND difficulty_score <= 0.4) AS BIGINT) AS medium_priority
FROM scored""")

FLEET_DIFFICULTY_SQL = _with("""
SELECT fleet_type, AVG(difficulty_score) AS avg_difficulty, CAST(COUNT(*) AS BIGINT) AS flights
FROM scored WHERE fleet_type IS NOT NULL GROUP BY 1 ORDER BY avg_difficulty DESC, fleet_type LIMIT 5""")

DIFFICULTY_DRIVERS_SQL = _with("""
SELECT CAST(COUNT(*) AS BIGINT) AS difficult_flights,
       CAST(COUNT(*) FILTER (WHERE delay_minutes > 30) AS BIGINT) AS long_delay,
       CAST(COUNT(*) FILTER (WHERE ground_pressure > 0) AS BIGINT) AS tight_turn,
       CAST(COUNT(*) FILTER (WHERE transfer_to_checked_ratio > 2) AS BIGINT) AS heavy_transfer,
       CAST(COUNT(*) FILTER (WHERE ssr_per_pax > 0.1) AS BIGINT) AS high_ssr
FROM scored WHERE difficulty_classification = 'Difficult'""")

BAGGAGE_SUMMARY_SQL = _with("""
SELECT AVG(transfer_to_checked_ratio) FILTER (WHERE origin_count > 0) AS avg_transfer_ratio,
       CAST(COUNT(*) FILTER (WHERE transfer_count > 0) AS BIGINT) AS flights_with_transfers,
       AVG(transfer_count) AS avg_transfer_bags, AVG(origin_count) AS avg_origin_bags, AVG(total_bags) AS avg_total_bags
FROM facts""", _FACTS)

GROUND_TIME_SUMMARY_SQL = _with("""
SELECT CAST(COUNT(*) FILTER (WHERE ground_pressure > 0) AS BIGINT) AS tight_turns,
       100.0 * COUNT(*) FILTER (WHERE ground_pressure > 0) / COUNT(*) AS pct_tight,
       AVG(scheduled_ground_time_minutes) AS avg_scheduled_ground, AVG(minimum_turn_minutes) AS avg_minimum_turn,
       AVG(scheduled_ground_time_minutes - minimum_turn_minutes) AS avg_buffer
FROM facts""", _FACTS)

SCORE_SUMMARY_SQL = _with("""
SELECT CAST(COUNT(difficulty_score) AS BIGINT) AS n, AVG(difficulty_score) AS mean, STDDEV_SAMP(difficulty_score) AS std,
       MIN(difficulty_score) AS min, quantile_cont(difficulty_score, 0.25) AS q1,
       quantile_cont(difficulty_score, 0.5) AS median, quantile_cont(difficulty_score, 0.75) AS q3,
       MAX(difficulty_score) AS max
FROM scored""")

TOP_FLIGHTS_SQL = _with("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY difficulty_score DESC, company_id, flight_number,
                                        scheduled_departure_date_local) AS INTEGER) AS position,
       company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code, difficulty_score,
       difficulty_classification
FROM scored ORDER BY position LIMIT 10""")

PEAK_DAYS_SQL = _with("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_difficulty DESC, scheduled_departure_date_local) AS INTEGER) AS position,
       scheduled_departure_date_local, avg_difficulty, flights
FROM (SELECT scheduled_departure_date_local, AVG(difficulty_score) AS avg_difficulty,
             CAST(COUNT(*) AS BIGINT) AS flights FROM scored GROUP BY 1)
ORDER BY position LIMIT 3""")

ROUTE_DIFFICULTY_SQL = _with("""
SELECT scheduled_departure_station_code AS origin, scheduled_arrival_station_code AS destination,
       scheduled_departure_station_code || ' → ' || scheduled_arrival_station_code AS route,
       AVG(difficulty_score) AS avg_difficulty, CAST(COUNT(*) AS BIGINT) AS flights
FROM scored
WHERE scheduled_departure_station_code IS NOT NULL AND scheduled_arrival_station_code IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 5
ORDER BY avg_difficulty DESC, origin, destination LIMIT 15""")

SUMMARY_REPORT_SQL = _with("""
SELECT CAST(COUNT(*) AS BIGINT) AS flights, AVG(difficulty_score) AS avg_score,
       CAST(COUNT(*) FILTER (WHERE difficulty_score > 0.3) AS BIGINT) AS high,
       CAST(COUNT(*) FILTER (WHERE difficulty_score >= 0.15 AND difficulty_score <= 0.3) AS BIGINT) AS medium,
       CAST(COUNT(*) FILTER (WHERE difficulty_score < 0.15) AS BIGINT) AS low,
       (SELECT scheduled_arrival_station_code FROM scored WHERE scheduled_arrival_station_code IS NOT NULL
        GROUP BY 1 ORDER BY AVG(difficulty_score) DESC, 1 LIMIT 1) AS hardest_destination,
       MIN(scheduled_departure_date_local) AS first_date, MAX(scheduled_departure_date_local) AS last_date
FROM scored""")

DROP_INCOMPLETE_FLIGHTS_SQL = """
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code,
       scheduled_departure_datetime_local
FROM flights
WHERE scheduled_departure_date_local IS NOT NULL AND scheduled_arrival_station_code IS NOT NULL
  AND scheduled_departure_datetime_local IS NOT NULL"""

SSR_PARETO_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY requests DESC, special_service_request) AS INTEGER) AS position,
       special_service_request, requests,
       100.0 * SUM(requests) OVER (ORDER BY requests DESC, special_service_request
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(requests) OVER () AS cum_pct,
       100.0 * SUM(requests) OVER (ORDER BY requests DESC, special_service_request
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(requests) OVER () <= 80
         AS within_80
FROM (SELECT special_service_request, CAST(COUNT(*) AS BIGINT) AS requests FROM remarks
      WHERE special_service_request IS NOT NULL GROUP BY 1)"""

TABLE_SUMMARY_SQL = """
SELECT 'flights' AS "table", CAST(COUNT(*) AS BIGINT) AS rows, 15 AS columns FROM flights
UNION ALL SELECT 'bookings', COUNT(*), 6 FROM bookings
UNION ALL SELECT 'remarks', COUNT(*), 5 FROM remarks
UNION ALL SELECT 'bags', COUNT(*), 6 FROM bags
UNION ALL SELECT 'airports', COUNT(*), 2 FROM airports"""

DUPLICATE_ROWS_SQL = """
SELECT "table", rows, rows - distinct_rows AS duplicate_rows,
       CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * (rows - distinct_rows) / rows END AS duplicate_pct FROM (
  SELECT 'flights' AS "table", (SELECT COUNT(*) FROM flights) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM flights)) AS distinct_rows
  UNION ALL SELECT 'bookings', (SELECT COUNT(*) FROM bookings), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bookings))
  UNION ALL SELECT 'remarks', (SELECT COUNT(*) FROM remarks), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM remarks))
  UNION ALL SELECT 'bags', (SELECT COUNT(*) FROM bags), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bags))
  UNION ALL SELECT 'airports', (SELECT COUNT(*) FROM airports), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM airports)))"""

ORACLE_SQL = {
    "passengers_per_flight": PASSENGERS_PER_FLIGHT_SQL,
    "booking_flight_bridge": BOOKING_FLIGHT_BRIDGE_SQL,
    "ssr_per_flight": SSR_PER_FLIGHT_SQL,
    "bag_counts": BAG_COUNTS_SQL,
    "flight_facts": FLIGHT_FACTS_SQL,
    "score_flights_base": SCORE_FLIGHTS_BASE_SQL,
    "destination_difficulty": DESTINATION_DIFFICULTY_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "delay_summary": DELAY_SUMMARY_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "delay_bands": DELAY_BANDS_SQL,
    "ground_bands": GROUND_BANDS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "priority_tiers": PRIORITY_TIERS_SQL,
    "fleet_difficulty": FLEET_DIFFICULTY_SQL,
    "difficulty_drivers": DIFFICULTY_DRIVERS_SQL,
    "baggage_summary": BAGGAGE_SUMMARY_SQL,
    "ground_time_summary": GROUND_TIME_SUMMARY_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "top_flights": TOP_FLIGHTS_SQL,
    "peak_days": PEAK_DAYS_SQL,
    "route_difficulty": ROUTE_DIFFICULTY_SQL,
    "summary_report": SUMMARY_REPORT_SQL,
    "drop_incomplete_flights": DROP_INCOMPLETE_FLIGHTS_SQL,
    "ssr_pareto": SSR_PARETO_SQL,
    "table_summary": TABLE_SUMMARY_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
}


# Profiles of the scored flights ---------------------------------------------------------------

_NUMERIC = ("passenger_count", "ssr_count", "transfer_count", "origin_count", "total_bags", "load_pct",
            "transfer_to_checked_ratio", "ground_pressure", "delay_minutes", "late_departure", "ssr_per_pax",
            "difficulty_score")

_SCORED_FACTS = _SCORED + """,
sf AS (
  SELECT """ + _FACT_COLUMNS + """, difficulty_score, difficulty_classification FROM scored),
long AS (
  SELECT * FROM (UNPIVOT (SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC) + """ FROM sf)
                 ON """ + ", ".join(_NUMERIC) + """ INTO NAME "column" VALUE value)),
mom AS (
  SELECT "column", COUNT(value) AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS std, MIN(value) AS min,
         MAX(value) AS max, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, VAR_POP(value) AS m2
  FROM long GROUP BY 1),
central AS (
  SELECT l."column", AVG(POWER(l.value - m.mean, 3)) AS m3, AVG(POWER(l.value - m.mean, 4)) AS m4
  FROM long l JOIN mom m USING ("column") GROUP BY 1)"""

NUMERIC_PROFILE_SQL = _with("""
SELECT m."column", CAST(m.n AS BIGINT) AS n, m.mean, m.median, m.std, m.min, m.max, m.q1, m.q3, m.q3 - m.q1 AS iqr,
       CASE WHEN m.m2 > 0 THEN c.m3 / POWER(m.m2, 1.5) END AS skewness,
       CASE WHEN m.m2 > 0 THEN c.m4 / (m.m2 * m.m2) - 3 END AS kurtosis
FROM mom m JOIN central c USING ("column")""", _SCORED_FACTS)

OUTLIERS_IQR_SQL = _with("""
SELECT m."column", m.q1, m.q3, m.q1 - 1.5 * (m.q3 - m.q1) AS lower, m.q3 + 1.5 * (m.q3 - m.q1) AS upper,
       CAST((SELECT COUNT(*) FROM long l WHERE l."column" = m."column"
              AND (l.value < m.q1 - 1.5 * (m.q3 - m.q1) OR l.value > m.q3 + 1.5 * (m.q3 - m.q1))) AS BIGINT) AS outliers,
       100.0 * (SELECT COUNT(*) FROM long l WHERE l."column" = m."column"
              AND (l.value < m.q1 - 1.5 * (m.q3 - m.q1) OR l.value > m.q3 + 1.5 * (m.q3 - m.q1)))
             / (SELECT COUNT(*) FROM sf) AS outlier_pct
FROM mom m""", _SCORED_FACTS)

OUTLIERS_ZSCORE_SQL = _with("""
SELECT m."column", m.mean, SQRT(m.m2) AS std_pop,
       CAST((SELECT COUNT(*) FROM long l WHERE l."column" = m."column" AND m.m2 > 0
              AND ABS(l.value - m.mean) / SQRT(m.m2) > 3) AS BIGINT) AS outliers,
       100.0 * (SELECT COUNT(*) FROM long l WHERE l."column" = m."column" AND m.m2 > 0
              AND ABS(l.value - m.mean) / SQRT(m.m2) > 3) / (SELECT COUNT(*) FROM sf) AS outlier_pct
FROM mom m""", _SCORED_FACTS)

TARGET_NORMALITY_SQL = _with("""
SELECT CAST(m.n AS BIGINT) AS n, m.mean, m.median, m.std,
       CASE WHEN m.m2 > 0 THEN c.m3 / POWER(m.m2, 1.5) END AS skewness,
       CASE WHEN m.m2 > 0 THEN c.m4 / (m.m2 * m.m2) - 3 END AS kurtosis,
       CASE WHEN m.m2 > 0 THEN m.n / 6.0 * (POWER(c.m3 / POWER(m.m2, 1.5), 2)
            + POWER(c.m4 / (m.m2 * m.m2) - 3, 2) / 4.0) END AS jb,
       CASE WHEN m.m2 > 0 THEN EXP(-(m.n / 6.0 * (POWER(c.m3 / POWER(m.m2, 1.5), 2)
            + POWER(c.m4 / (m.m2 * m.m2) - 3, 2) / 4.0)) / 2.0) END AS p_value
FROM mom m JOIN central c USING ("column") WHERE m."column" = 'difficulty_score'""", _SCORED_FACTS)

TARGET_BALANCE_SQL = _with("""
SELECT difficulty_classification, CAST(COUNT(*) AS BIGINT) AS flights,
       COUNT(*) / (SELECT COUNT(*) FROM sf)::DOUBLE AS share,
       COUNT(*) = MAX(COUNT(*)) OVER () AS is_most, COUNT(*) = MIN(COUNT(*)) OVER () AS is_least
FROM sf WHERE difficulty_classification IS NOT NULL GROUP BY 1""", _SCORED_FACTS)

BIN_EQUAL_WIDTH_SQL = _with("""
SELECT bin, lower, upper, CAST(flights AS BIGINT) AS flights, flights / NULLIF(n, 0)::DOUBLE AS share FROM (
  SELECT 'Low' AS bin, a AS lower, a + (b - a) / 3 AS upper,
         (SELECT COUNT(*) FROM sf WHERE a <> b AND difficulty_score <= a + (b - a) / 3) AS flights, n, 0 AS o FROM e
  UNION ALL
  SELECT 'Medium', a + (b - a) / 3, a + 2 * (b - a) / 3,
         (SELECT COUNT(*) FROM sf WHERE difficulty_score IS NOT NULL AND (a = b OR
            (difficulty_score > a + (b - a) / 3 AND difficulty_score <= a + 2 * (b - a) / 3))), n, 1 FROM e
  UNION ALL
  SELECT 'High', a + 2 * (b - a) / 3, b,
         (SELECT COUNT(*) FROM sf WHERE a <> b AND difficulty_score > a + 2 * (b - a) / 3), n, 2 FROM e)""",
    _SCORED_FACTS + """,
e AS (SELECT MIN(difficulty_score) AS a, MAX(difficulty_score) AS b, COUNT(difficulty_score) AS n FROM sf)""")

BIN_QUANTILE_SQL = _with("""
SELECT bin, lower, upper, CAST(flights AS BIGINT) AS flights FROM (
  SELECT 'Low' AS bin, mn AS lower, c1 AS upper,
         (SELECT COUNT(*) FROM sf WHERE difficulty_score <= c1) AS flights FROM edges
  UNION ALL SELECT 'Medium', c1, c2,
         (SELECT COUNT(*) FROM sf WHERE difficulty_score > c1 AND difficulty_score <= c2) FROM edges
  UNION ALL SELECT 'High', c2, mx,
         (SELECT COUNT(*) FROM sf WHERE difficulty_score > c1 AND difficulty_score > c2) FROM edges)""",
    _SCORED_FACTS + """,
q AS (SELECT MIN(difficulty_score) AS mn, MAX(difficulty_score) AS mx,
             quantile_cont(difficulty_score, 1.0 / 3) AS t1, quantile_cont(difficulty_score, 2.0 / 3) AS t2,
             quantile_cont(difficulty_score, 0.33) AS f1, quantile_cont(difficulty_score, 0.67) AS f2 FROM sf),
edges AS (SELECT mn, mx, CASE WHEN mn < t1 AND t1 < t2 AND t2 < mx THEN t1 ELSE f1 END AS c1,
                 CASE WHEN mn < t1 AND t1 < t2 AND t2 < mx THEN t2 ELSE f2 END AS c2 FROM q)""")

HISTOGRAM_SQL = _with("""
SELECT CAST(i AS INTEGER) AS bin,
       CASE WHEN b = a THEN a ELSE a + (i - 1) * (b - a) / 25 END AS lower,
       CASE WHEN b = a THEN a WHEN i = 25 THEN b ELSE a + i * (b - a) / 25 END AS upper,
       CAST((SELECT COUNT(*) FROM sf WHERE difficulty_score IS NOT NULL AND
             (CASE WHEN b = a THEN 1 ELSE LEAST(CAST(FLOOR((difficulty_score - a) / ((b - a) / 25)) AS INTEGER) + 1, 25)
              END) = i) AS BIGINT) AS flights
FROM range(1, 26) t(i), (SELECT MIN(difficulty_score) AS a, MAX(difficulty_score) AS b FROM sf)""", _SCORED_FACTS)

BOX_STATS_SQL = _with("""
SELECT fleet_type, CAST(n AS BIGINT) AS n, q1, median, q3, whisker_low, whisker_high,
       CAST((SELECT COUNT(*) FROM sf s WHERE s.fleet_type = w.fleet_type AND s.difficulty_score IS NOT NULL
             AND (s.difficulty_score < whisker_low OR s.difficulty_score > whisker_high)) AS BIGINT) AS outliers
FROM (
  SELECT f.*, (SELECT MIN(difficulty_score) FROM sf s WHERE s.fleet_type = f.fleet_type
                AND s.difficulty_score >= f.q1 - 1.5 * (f.q3 - f.q1)) AS whisker_low,
              (SELECT MAX(difficulty_score) FROM sf s WHERE s.fleet_type = f.fleet_type
                AND s.difficulty_score <= f.q3 + 1.5 * (f.q3 - f.q1)) AS whisker_high
  FROM (SELECT fleet_type, COUNT(difficulty_score) AS n, quantile_cont(difficulty_score, 0.25) AS q1,
               quantile_cont(difficulty_score, 0.5) AS median, quantile_cont(difficulty_score, 0.75) AS q3
        FROM sf WHERE fleet_type IS NOT NULL AND difficulty_score IS NOT NULL GROUP BY 1) f) w""", _SCORED_FACTS)

SEGMENT_STATS_SQL = _with("""
SELECT segment_column, segment_value, mean, median, std, CAST(n AS BIGINT) AS n,
       CASE WHEN mean IS NULL OR std IS NULL OR mean = 0 THEN NULL ELSE std / mean END AS cv
FROM (
  SELECT segment_column, segment_value,
         round_even(AVG(difficulty_score), 4) AS mean, round_even(quantile_cont(difficulty_score, 0.5), 4) AS median,
         round_even(STDDEV_SAMP(difficulty_score), 4) AS std, COUNT(*) AS n
  FROM (SELECT 'company_id' AS segment_column, company_id AS segment_value, difficulty_score FROM sf
        UNION ALL SELECT 'fleet_type', fleet_type, difficulty_score FROM sf
        UNION ALL SELECT 'scheduled_arrival_station_code', scheduled_arrival_station_code, difficulty_score FROM sf)
  WHERE segment_value IS NOT NULL AND difficulty_score IS NOT NULL GROUP BY 1, 2)""", _SCORED_FACTS)

LOAD_SUMMARY_SQL = _with("""
SELECT 100.0 * AVG(load_pct) AS avg_load_pct,
       CAST(COUNT(*) FILTER (WHERE load_pct > 0.85) AS BIGINT) AS high_load_flights,
       CAST(COUNT(*) FILTER (WHERE load_pct >= 0.70 AND load_pct <= 0.85) AS BIGINT) AS medium_load_flights,
       quantile_cont(load_pct, 0.25) AS load_q1, quantile_cont(load_pct, 0.5) AS load_median,
       quantile_cont(load_pct, 0.75) AS load_q3,
       COALESCE(CASE WHEN VAR_POP(load_pct) FILTER (WHERE difficulty_score IS NOT NULL) > 0
                      AND VAR_POP(difficulty_score) FILTER (WHERE load_pct IS NOT NULL) > 0
                     THEN CORR(load_pct, difficulty_score) END, 0.0) AS load_score_corr
FROM sf""", _SCORED_FACTS)

CORR_PEARSON_SQL = _with("""
SELECT COALESCE(CASE WHEN VAR_POP(delay_minutes) FILTER (WHERE difficulty_score IS NOT NULL) > 0
                      AND VAR_POP(difficulty_score) FILTER (WHERE delay_minutes IS NOT NULL) > 0
                     THEN CORR(delay_minutes, difficulty_score) END, 0.0) AS r,
       CAST(COUNT(*) FILTER (WHERE delay_minutes IS NOT NULL AND difficulty_score IS NOT NULL) AS BIGINT) AS n
FROM sf""", _SCORED_FACTS)

MISSING_PROFILE_SQL = """
SELECT "column", CAST(position AS INTEGER) AS position, CAST(missing AS BIGINT) AS missing,
       100.0 * missing / (SELECT COUNT(*) FROM flights) AS missing_pct
FROM (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', {i + 1}, (SELECT COUNT(*) FROM flights WHERE {c} IS NULL))" for i, c in enumerate((
        "company_id", "flight_number", "scheduled_departure_date_local", "scheduled_departure_station_code",
        "scheduled_arrival_station_code", "scheduled_departure_datetime_local", "scheduled_arrival_datetime_local",
        "actual_departure_datetime_local", "actual_arrival_datetime_local", "total_seats", "fleet_type", "carrier",
        "scheduled_ground_time_minutes", "actual_ground_time_minutes", "minimum_turn_minutes"))) + """
      ) t("column", position, missing))"""

_TEXT = ("company_id", "flight_number", "scheduled_departure_station_code", "scheduled_arrival_station_code",
         "fleet_type", "carrier")

_TEXT_COUNTS = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, COUNT(*) AS rows FROM flights WHERE {c} IS NOT NULL GROUP BY 2"
    for c in _TEXT) + ")"

CATEGORICAL_PROFILE_SQL = _TEXT_COUNTS + """
SELECT "column", CAST(COUNT(*) AS BIGINT) AS distinct_values,
       MAX(value) FILTER (WHERE rn = 1) AS top_value,
       CAST(MAX(rows) FILTER (WHERE rn = 1) AS BIGINT) AS top_count
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY rows DESC, CAST(value AS BLOB)) AS rn FROM counts)
GROUP BY 1"""

TOP_VALUES_SQL = _TEXT_COUNTS + """
SELECT "column", CAST(position AS INTEGER) AS position, value, CAST(rows AS BIGINT) AS rows FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY rows DESC, CAST(value AS BLOB)) AS position FROM counts)
WHERE position <= 10"""

ORACLE_SQL.update({
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "outliers_iqr": OUTLIERS_IQR_SQL,
    "outliers_zscore": OUTLIERS_ZSCORE_SQL,
    "target_normality": TARGET_NORMALITY_SQL,
    "target_balance": TARGET_BALANCE_SQL,
    "bin_equal_width": BIN_EQUAL_WIDTH_SQL,
    "bin_quantile": BIN_QUANTILE_SQL,
    "histogram": HISTOGRAM_SQL,
    "box_stats": BOX_STATS_SQL,
    "segment_stats": SEGMENT_STATS_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "corr_pearson": CORR_PEARSON_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "top_values": TOP_VALUES_SQL,
})

SCORED_FACTS_SQL = _with("SELECT * FROM sf", _SCORED_FACTS)

FLEET_TURN_BUFFER_SQL = _with("""
SELECT fleet_type, CAST(COUNT(*) AS BIGINT) AS flights, AVG(scheduled_ground_time_minutes) AS avg_scheduled_ground,
       AVG(minimum_turn_minutes) AS avg_minimum_turn,
       AVG(scheduled_ground_time_minutes - minimum_turn_minutes) AS avg_buffer,
       100.0 * COUNT(*) FILTER (WHERE ground_pressure > 0) / COUNT(*) AS tight_pct
FROM facts WHERE fleet_type IS NOT NULL GROUP BY 1""", _FACTS)

ORACLE_SQL["fleet_turn_buffer"] = FLEET_TURN_BUFFER_SQL

ROUTE_DELAY_PROFILE_SQL = _with("""
SELECT scheduled_departure_station_code AS origin, scheduled_arrival_station_code AS destination,
       CAST(hour(scheduled_departure_datetime_local) AS INTEGER) AS departure_hour,
       CAST(COUNT(*) AS BIGINT) AS flights, AVG(delay_minutes) AS avg_delay,
       quantile_cont(delay_minutes, 0.5) AS median_delay, quantile_cont(delay_minutes, 0.9) AS p90_delay
FROM facts
WHERE scheduled_departure_station_code IS NOT NULL AND scheduled_arrival_station_code IS NOT NULL
GROUP BY 1, 2, 3""", _FACTS)

SSR_MIX_BY_DESTINATION_SQL = """
WITH reach AS (
  SELECT DISTINCT b.record_locator, f.scheduled_arrival_station_code
  FROM (SELECT DISTINCT record_locator, company_id, flight_number, scheduled_departure_date_local FROM bookings
        WHERE record_locator IS NOT NULL) b
  JOIN (SELECT DISTINCT company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code
        FROM flights WHERE scheduled_arrival_station_code IS NOT NULL) f
    ON f.company_id = b.company_id AND f.flight_number = b.flight_number
   AND f.scheduled_departure_date_local = b.scheduled_departure_date_local),
counts AS (
  SELECT reach.scheduled_arrival_station_code, r.special_service_request, CAST(COUNT(*) AS BIGINT) AS requests
  FROM remarks r JOIN reach ON reach.record_locator = r.record_locator
  WHERE r.special_service_request IS NOT NULL GROUP BY 1, 2)
SELECT scheduled_arrival_station_code, special_service_request, requests,
       requests / SUM(requests) OVER (PARTITION BY scheduled_arrival_station_code)::DOUBLE AS share
FROM counts"""

ORACLE_SQL["route_delay_profile"] = ROUTE_DELAY_PROFILE_SQL
ORACLE_SQL["ssr_mix_by_destination"] = SSR_MIX_BY_DESTINATION_SQL

SCORE_DRIFT_SQL = _with("""
SELECT scheduled_arrival_station_code, scheduled_departure_date_local, flights, avg_difficulty,
       avg_difficulty - LAG(avg_difficulty) OVER (PARTITION BY scheduled_arrival_station_code
                                                  ORDER BY scheduled_departure_date_local) AS change
FROM (SELECT scheduled_arrival_station_code, scheduled_departure_date_local, CAST(COUNT(*) AS BIGINT) AS flights,
             AVG(difficulty_score) AS avg_difficulty
      FROM scored WHERE scheduled_arrival_station_code IS NOT NULL GROUP BY 1, 2)""")

ORACLE_SQL["score_drift"] = SCORE_DRIFT_SQL


# Reports over other reports, raw tables and rows behind counts ------------------------------------

GLOBAL_RANK_SQL = _with("""
SELECT company_id, flight_number, scheduled_departure_date_local, difficulty_score,
       CAST(r AS BIGINT) AS global_rank, CAST(r AS DOUBLE) / COUNT(*) OVER () AS global_percentile,
       CASE WHEN lo = hi OR (difficulty_score > lo + (hi - lo) / 3 AND difficulty_score <= lo + 2 * (hi - lo) / 3) THEN 'Medium'
            WHEN difficulty_score <= lo + (hi - lo) / 3 THEN 'Easy' ELSE 'Difficult' END AS global_class
FROM (SELECT *, DENSE_RANK() OVER (ORDER BY round(difficulty_score, 11) DESC) AS r,
             MIN(difficulty_score) OVER () AS lo, MAX(difficulty_score) OVER () AS hi FROM scored) s""")

HIGH_DIFFICULTY_KPIS_SQL = _with("""
SELECT COUNT(*) FILTER (WHERE difficulty_score > 0.3) AS high_flights,
       100.0 * COUNT(*) FILTER (WHERE difficulty_score > 0.3) / COUNT(*) AS high_pct,
       COALESCE(AVG(delay_minutes) FILTER (WHERE difficulty_score > 0.3), 0) AS avg_delay_high,
       COUNT(*) FILTER (WHERE ground_pressure > 0) AS tight_turns,
       100.0 * COUNT(*) FILTER (WHERE ground_pressure > 0) / COUNT(*) AS tight_pct,
       ANY_VALUE((SELECT scheduled_arrival_station_code FROM (""" + DESTINATION_DIFFICULTY_SQL + """) LIMIT 1)) AS top_destination,
       ANY_VALUE((SELECT flight_count FROM (""" + DESTINATION_DIFFICULTY_SQL + """) LIMIT 1)) AS top_destination_flights
FROM scored""")

EXECUTIVE_SUMMARY_SQL = _with("""
SELECT COUNT(*) AS flights, AVG(difficulty_score) AS avg_score, STDDEV_SAMP(difficulty_score) AS std_score,
       COUNT(*) FILTER (WHERE difficulty_classification = 'Difficult') AS difficult_flights,
       COUNT(*) FILTER (WHERE difficulty_score > 0.7) AS very_high,
       100.0 * COUNT(*) FILTER (WHERE difficulty_score > 0.7) / COUNT(*) AS very_high_pct, AVG(delay_minutes) AS avg_delay,
       100.0 * (""" + " + ".join(f"COUNT({c.split(' AS ')[-1].strip()})" for c in _FACT_COLUMNS.replace("\n", " ").split(",")) + """
                + COUNT(difficulty_score) + COUNT(difficulty_classification)) / (18 * COUNT(*)) AS completeness_pct,
       CASE WHEN AVG(difficulty_score) > 0.5 THEN 'elevated' WHEN AVG(difficulty_score) > 0.3 THEN 'moderate' ELSE 'low' END AS level
FROM sf""", _SCORED_FACTS)

DESTINATION_EXTREMES_SQL = """
WITH d AS (SELECT *, ROW_NUMBER() OVER () AS i, COUNT(*) OVER () AS n FROM (""" + DESTINATION_DIFFICULTY_SQL + """))
SELECT 'hardest' AS "end", CAST(i AS INTEGER) AS position, scheduled_arrival_station_code, avg_difficulty, flight_count FROM d WHERE i <= 10
UNION ALL SELECT 'easiest', CAST(n - i + 1 AS INTEGER), scheduled_arrival_station_code, avg_difficulty, flight_count FROM d WHERE n - i < 10"""

EXPORT_HIGH_DIFFICULTY_SQL = _with("""
SELECT company_id, flight_number, scheduled_departure_date_local, scheduled_arrival_station_code, difficulty_score,
       difficulty_classification FROM scored WHERE difficulty_score > 0.3""")

HIGH_CORR_PAIRS_SQL = _with(" UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, r FROM (SELECT CORR({a}, {b}) AS r FROM sf) WHERE NOT isnan(r) AND ABS(r) > 0.7"
    for a in _NUMERIC for b in _NUMERIC if a < b), _SCORED_FACTS)

SSR_DELAY_CONTROLLED_SQL = _with("""
SELECT t AS threshold, COUNT(*) FILTER (WHERE high) AS high_ssr_flights,
       AVG(delay_minutes) FILTER (WHERE high) AS avg_delay_high, AVG(delay_minutes) FILTER (WHERE NOT high) AS avg_delay_low,
       AVG(delay_minutes) FILTER (WHERE high) - AVG(delay_minutes) FILTER (WHERE NOT high) AS raw_gap,
       COUNT(*) FILTER (WHERE high AND load_pct > 0.8) AS high_load_high_ssr,
       COUNT(*) FILTER (WHERE NOT high AND load_pct > 0.8) AS high_load_low_ssr,
       AVG(delay_minutes) FILTER (WHERE high AND load_pct > 0.8)
         - AVG(delay_minutes) FILTER (WHERE NOT high AND load_pct > 0.8) AS controlled_gap,
       COALESCE(AVG(delay_minutes) FILTER (WHERE high AND load_pct > 0.8)
         - AVG(delay_minutes) FILTER (WHERE NOT high AND load_pct > 0.8) > 2, FALSE) AS finding,
       AVG(ssr_per_pax) AS avg_ssr_per_pax, CORR(ssr_per_pax, delay_minutes) AS ssr_delay_corr
FROM (SELECT *, ssr_per_pax > t AS high FROM facts, (SELECT quantile_cont(ssr_per_pax, 0.75) AS t FROM facts)) GROUP BY t""", _FACTS)

BAG_SCAN_DELAY_SQL = """
SELECT lower(trim(bag_type)) AS bag_type, COUNT(*) AS bags, COUNT(*) FILTER (WHERE lead IS NULL) AS undated,
       COUNT(*) FILTER (WHERE lead < 0) AS after_flight_day, COUNT(*) FILTER (WHERE lead = 0) AS same_day,
       COUNT(*) FILTER (WHERE lead = 1) AS day_before, COUNT(*) FILTER (WHERE lead > 1) AS earlier, AVG(lead) AS mean_lead_days,
       100.0 * COUNT(*) FILTER (WHERE lead = 0) / NULLIF(COUNT(lead), 0) AS same_day_pct
FROM (SELECT *, scheduled_departure_date_local - bag_tag_issue_date AS lead FROM bags WHERE bag_type IS NOT NULL) GROUP BY 1"""

OUTLIER_FLIGHTS_SQL = _with("""
SELECT company_id, flight_number, scheduled_departure_date_local, "column", method, value
FROM (UNPIVOT (SELECT company_id, flight_number, scheduled_departure_date_local, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC) + """ FROM sf) ON """ + ", ".join(_NUMERIC) + """ INTO NAME "column" VALUE value) v
JOIN mom m USING ("column"), (VALUES ('iqr'), ('zscore')) AS w(method)
WHERE CASE method WHEN 'iqr' THEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
                  ELSE m2 > 0 AND ABS(value - mean) / SQRT(m2) > 3 END""", _SCORED_FACTS)

COLUMN_BOX_STATS_SQL = _with("""
SELECT "column", n, q1, median, q3, whisker_low, whisker_high,
       (SELECT COUNT(*) FROM long l WHERE l."column" = w."column" AND (value < whisker_low OR value > whisker_high)) AS outliers
FROM (SELECT m.*, (SELECT MIN(value) FROM long l WHERE l."column" = m."column" AND value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT MAX(value) FROM long l WHERE l."column" = m."column" AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM mom m) w""", _SCORED_FACTS)

COUNTRY_DIFFICULTY_SQL = _with("""
SELECT a AS origin_country, b AS destination_country, CASE WHEN a <> 'Unknown' AND b <> 'Unknown' THEN a <> b END AS international,
       COUNT(*) AS flights, AVG(difficulty_score) AS avg_difficulty, AVG(delay_minutes) AS avg_delay,
       COUNT(*) FILTER (WHERE code IN ('ZRH', 'MEX', 'LHR', 'CDG', 'FRA', 'NRT', 'ICN')) AS listed_flights
FROM (SELECT *, scheduled_arrival_station_code AS code,
             COALESCE((SELECT MIN(iso_country_code) FROM airports WHERE upper(trim(airport_iata_code))
                       = upper(trim(scheduled_departure_station_code))), 'Unknown') AS a,
             COALESCE((SELECT MIN(iso_country_code) FROM airports WHERE upper(trim(airport_iata_code))
                       = upper(trim(scheduled_arrival_station_code))), 'Unknown') AS b FROM scored) GROUP BY 1, 2""")

ORACLE_SQL |= {
    "country_difficulty": COUNTRY_DIFFICULTY_SQL,
    "global_rank": GLOBAL_RANK_SQL,
    "high_difficulty_kpis": HIGH_DIFFICULTY_KPIS_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "destination_extremes": DESTINATION_EXTREMES_SQL,
    "export_high_difficulty": EXPORT_HIGH_DIFFICULTY_SQL,
    "high_corr_pairs": HIGH_CORR_PAIRS_SQL,
    "ssr_delay_controlled": SSR_DELAY_CONTROLLED_SQL,
    "bag_scan_delay": BAG_SCAN_DELAY_SQL,
    "outlier_flights": OUTLIER_FLIGHTS_SQL,
    "column_box_stats": COLUMN_BOX_STATS_SQL,
}
