"""DuckDB SQL reference queries for the chat jobs."""

EVENTS_CTE = """
    events AS (
        SELECT * EXCLUDE (role),
            CASE WHEN role IN ('user', 'assistant') THEN role ELSE 'system' END AS speaker,
            CAST(count(*) FILTER (WHERE cleared) OVER by_turn AS INT) AS epoch,
            row_number() OVER by_turn - 1 AS place
        FROM (SELECT DISTINCT * FROM chat_events WHERE {condition})
        WINDOW by_turn AS (PARTITION BY conv_id ORDER BY turn)
    ),
    contexts AS (
        SELECT *, list_prepend(
            struct_pack(role := 'system', content := '何かお役に立てることはありますか？'),
            list(struct_pack(role := speaker, content := text))
                OVER (PARTITION BY conv_id, epoch ORDER BY turn)) AS messages
        FROM events WHERE text IS NOT NULL
    )"""

TURN_CONTEXTS = f"""
WITH {EVENTS_CTE.format(condition="true")}
SELECT conv_id, turn, epoch,
    CASE WHEN coalesce(model_choice, 'GPT-3.5') = 'GPT-3.5' THEN 'gpt-3.5-turbo-0613' ELSE 'gpt-4'
    END AS model,
    CASE WHEN temperature BETWEEN 0 AND 2 THEN temperature ELSE 0 END AS temperature,
    CAST(len(messages) AS INT) AS n_messages, messages
FROM contexts WHERE speaker = 'user'
"""

USAGE_BY_MODEL = f"""
SELECT CAST(sent_at AS DATE) AS day, model, count(*) AS n_requests,
    CAST(sum(n_messages) AS BIGINT) AS messages_sent, CAST(sum(chars) AS BIGINT) AS chars_sent,
    CAST(max(chars) AS BIGINT) AS longest_request_chars
FROM (SELECT *, list_sum([length(m.content) FOR m IN messages]) AS chars FROM ({TURN_CONTEXTS}))
    JOIN (SELECT DISTINCT conv_id, turn, sent_at FROM chat_events) USING (conv_id, turn)
GROUP BY 1, 2
"""

SESSION_EPOCHS = f"""
WITH {EVENTS_CTE.format(condition="true")}
SELECT conv_id, epoch, CAST(len(messages) - 1 AS INT) AS seq, turn, speaker AS role, text AS content
FROM contexts
UNION ALL
SELECT DISTINCT conv_id, epoch, 0, NULL, 'system', '何かお役に立てることはありますか？' FROM events
"""

TRANSCRIPTS = """
SELECT conv_id, count(*) AS n_messages,
    string_agg(line, chr(10) ORDER BY turn NULLS LAST, line) AS transcript
FROM (
    SELECT conv_id, turn,
        CASE WHEN role IN ('user', 'assistant') THEN role ELSE 'System message' END
            || ': ' || coalesce(text, '') AS line
    FROM conversations
) GROUP BY conv_id
"""
