"""DuckDB reference SQL for the accident queries."""

from millrace.queries.common_sql import parse_timestamp

ACCIDENT_WEEKDAYS = f"""
SELECT accident_id, severity, start_time, state_code, (dayofweek({parse_timestamp("start_time")}) + 1)::INT AS weekday
FROM road_accidents"""

ACCIDENTS_BY_WEEKDAY = (
    f"SELECT weekday, count(*) AS cnt FROM ({ACCIDENT_WEEKDAYS}) GROUP BY weekday"
)

ACCIDENTS_BY_SEVERITY = (
    "SELECT severity, count(*) AS cnt FROM road_accidents GROUP BY severity"
)

ACCIDENT_BREAKDOWN = f"""
SELECT grouping(state_code, weekday, severity)::INT AS rolled_up, state_code, weekday, severity, count(*) AS cnt
FROM ({ACCIDENT_WEEKDAYS}) GROUP BY CUBE (state_code, weekday, severity) HAVING cnt > 0"""
