"""DuckDB reference SQL for the directory queries."""

_IS_VALID_CHANGE = "username IS NOT NULL AND op IN ('upsert', 'remove')"

_LATEST_CHANGES = f"""
SELECT * FROM directory_changes WHERE {_IS_VALID_CHANGE}
QUALIFY row_number() OVER (PARTITION BY username ORDER BY seq DESC) = 1"""

DIRECTORY_CURRENT_STATE = f"SELECT username, realname, host_name, port, seq FROM ({_LATEST_CHANGES}) WHERE op = 'upsert'"

DIRECTORY_UPSERT_STREAM = f"""
SELECT username, op = 'upsert' AS present, if(present, realname, NULL) AS realname,
       if(present, host_name, NULL) AS host_name, if(present, port, NULL) AS port, seq AS last_seq
FROM ({_LATEST_CHANGES})"""

DIRECTORY_CALL_OUTCOMES = f"""
SELECT seq, username,
       CASE WHEN NOT accepted THEN 'refused'
            WHEN op = 'upsert' THEN if(lag(op) OVER calls = 'upsert', 'replaced', 'created')
            ELSE if(lag(op) OVER calls = 'upsert', 'removed', 'absent') END AS outcome,
       CASE WHEN accepted AND op = 'upsert' THEN lead(seq) OVER calls END AS ended_seq
FROM (SELECT DISTINCT seq, op, username, {_IS_VALID_CHANGE} AS accepted FROM directory_changes)
WINDOW calls AS (PARTITION BY username, accepted ORDER BY seq)"""
