"""DuckDB reference queries for the final output of the chat jobs."""


def _epoch_seconds_sql(timestamp_expr: str) -> str:
    return f"floor(epoch_us({timestamp_expr}) / 1e6)::BIGINT"


def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _json_integer_sql(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.{key}' AS BIGINT) END"


def _sender_ranking_sql(report_times_sql: str) -> str:
    return f"""
SELECT as_of, window_minutes,
       row_number() OVER (PARTITION BY as_of, window_minutes ORDER BY count(*) DESC, username)::INTEGER AS rank,
       username, count(*) AS n
FROM messages, ({report_times_sql}) reports(as_of), (VALUES (1), (10)) windows(window_minutes)
WHERE clock <= as_of AND timestamp >= as_of - 60 * window_minutes
GROUP BY as_of, window_minutes, username"""


_MESSAGES_CTES = f"""
    records AS (
        SELECT *, {_json_string_sql("username")} AS username, {_json_integer_sql("channel_id")} AS channel_id,
               {_json_integer_sql("message_id")} AS message_id, {_json_string_sql("text")} AS text,
               {_json_integer_sql("timestamp")} AS timestamp, {_epoch_seconds_sql("arrived_at")} AS clock
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM topic_records)),
    messages AS MATERIALIZED (
        FROM records WHERE username IS NOT NULL AND message_id IS NOT NULL AND timestamp IS NOT NULL)"""

_OUTGOING_MESSAGES_CTE = f"""
    messages AS (
        SELECT event_no AS record_id,
               CASE WHEN sender_id IS NULL THEN 'unknown' WHEN sender_username != '' THEN sender_username
                    WHEN sender_first_name != '' THEN sender_first_name ELSE 'user_' || sender_id END AS username,
               channel_id, message_id, coalesce(text, '') AS text, {_epoch_seconds_sql("sent_at")} AS timestamp,
               {_epoch_seconds_sql("received_at")} AS clock
        FROM chat_events SEMI JOIN subscribed_channels USING (channel_id))"""

NORMALIZED_MESSAGES = (
    f"WITH {_OUTGOING_MESSAGES_CTE} SELECT * EXCLUDE (clock) FROM messages"
)

PUBLISHED_MESSAGES = (
    f"WITH {_OUTGOING_MESSAGES_CTE} SELECT * EXCLUDE (record_id, clock) FROM messages"
)

RELAYED_RANKING = f"WITH {_OUTGOING_MESSAGES_CTE} {_sender_ranking_sql('SELECT max(clock) FROM messages')}"

DECODED_MESSAGES = f"WITH {_MESSAGES_CTES} SELECT record_id, username, channel_id, message_id, text, timestamp FROM messages"

REJECTED_RECORDS = f"""
WITH {_MESSAGES_CTES}
SELECT record_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN list_count(doc ->> ['$.username', '$.message_id', '$.timestamp']) < 3 THEN 'missing_field'
            ELSE 'wrong_type' END AS reason,
       payload
FROM records ANTI JOIN messages USING (record_id)
"""

FIRST_DELIVERIES = f"""
WITH {_MESSAGES_CTES}
SELECT record_id, username, channel_id, message_id, timestamp FROM messages
QUALIFY channel_id IS NULL OR row_number() OVER (PARTITION BY channel_id, message_id ORDER BY arrived_at, record_id) = 1
"""

TRAILING_COUNTS = (
    f"WITH {_MESSAGES_CTES} {_sender_ranking_sql('SELECT max(clock) FROM messages')}"
)

ACTIVITY_REPORTS = f"""
WITH RECURSIVE {_MESSAGES_CTES},
    clocks AS MATERIALIZED (SELECT DISTINCT clock FROM messages),
    chain(moment, is_report) AS (
        SELECT min(clock), false FROM clocks
        UNION ALL
        SELECT (SELECT min(clock) FROM clocks WHERE clock >= moment + 30), true FROM chain WHERE moment IS NOT NULL)
{_sender_ranking_sql("SELECT moment FROM chain WHERE is_report UNION SELECT max(clock) FROM clocks")}
"""

SENDER_ACTIVITY = f"""
WITH {_MESSAGES_CTES}
SELECT as_of, username, count(*) FILTER (timestamp >= as_of - 60) AS n_1min, count(*) AS n_10min
FROM messages, (SELECT max(clock) AS as_of FROM messages) WHERE timestamp >= as_of - 600 GROUP BY as_of, username
"""

SLIDING_COUNTS = f"""
WITH {_MESSAGES_CTES}
SELECT window_minutes, (floor(timestamp / 30)::BIGINT + step) * 30 AS window_end, username, count(*) AS n
FROM messages, (VALUES (1), (10)) windows(window_minutes), range(1, 21) steps(step)
WHERE timestamp >= clock - 600 AND step <= 2 * window_minutes GROUP BY ALL
"""

MESSAGE_LATENESS = f"""
WITH {_MESSAGES_CTES}
SELECT floor(clock / 60)::BIGINT * 60 AS minute_start, count(*) AS messages, count(*) FILTER (lag < 0) AS ahead,
       count(*) FILTER (lag > 60) AS late_1min, count(*) FILTER (lag > 600) AS late_10min, max(lag) AS max_lag
FROM (SELECT clock, clock - timestamp AS lag FROM messages) GROUP BY ALL
"""

CHANNEL_ACTIVITY = f"""
SELECT channel_id, title, floor({_epoch_seconds_sql("sent_at")} / 60)::BIGINT * 60 AS minute_start, count(*) AS messages,
       count(DISTINCT sender_id) AS senders
FROM chat_events JOIN subscribed_channels USING (channel_id) GROUP BY ALL
"""

SENDER_SESSIONS = f"""
WITH {_MESSAGES_CTES},
    marked AS (
        SELECT username, timestamp,
               timestamp - 600 > lag(timestamp) OVER (PARTITION BY username ORDER BY timestamp) AS opens
        FROM messages WHERE timestamp >= clock - 600),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY timestamp) AS session FROM marked)
SELECT username, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS messages
FROM numbered GROUP BY username, session
"""
