"""DuckDB SQL equivalents of the inbox plans."""

from gleanery.plans.sql import json_array, json_string, valid_json

FILES_CTE = f"files AS (SELECT *, {valid_json('response')} AS doc FROM inbox_files)"

SCANS_CTES = f"""{FILES_CTE},
    scans AS (
        SELECT file_id, file_path,
            [{json_string("page", "$.full_text_annotation.text")} FOR page IN coalesce(
                CASE WHEN suffix(file_path, '.pdf')
                        THEN {json_array("doc", "$.responses[0].responses")}
                    WHEN doc IS NOT NULL THEN [CAST(doc AS JSON)] END, [])] AS pages
        FROM files WHERE regexp_matches(file_path, '[.](pdf|png|jpg)$')
    )"""

MATCHING_FILES = """
SELECT file_path, string_split(file_path, '/')[-1] AS file_name, octet_length(content) AS n_bytes,
    sha256(content) AS sha256
FROM inbox_files WHERE regexp_full_match(file_path, 'scans/[^/]*/[^/]*[.]pdf')
"""

LANDING_MANIFEST = """
SELECT file_id, 'data/' || file_path AS object_key, octet_length(landed) AS n_bytes,
    sha256(landed) AS sha256
FROM (
    SELECT *, CASE WHEN file_id = min(file_id) OVER (PARTITION BY file_path)
        AND NOT list_has_any(string_split(file_path, '/'), ['', '.', '..'])
        THEN content END AS landed
    FROM inbox_files WHERE suffix(file_path, '.csv')
)
"""

PAGE_TEXTS = f"""
WITH {SCANS_CTES}
SELECT file_id, CAST(generate_subscripts(pages, 1) - 1 AS INT) AS page_no, unnest(pages) AS text
FROM scans
"""

FIRST_PAGE_TEXTS = f"""
WITH {SCANS_CTES}
SELECT file_id,
    CASE WHEN pages[1] IS NOT NULL THEN 'output/' || file_path[:-5] || '.txt' END AS output_path,
    pages[1] AS text
FROM scans
"""

DOCUMENT_TEXTS = f"""
WITH {SCANS_CTES}
SELECT file_id, file_path, CAST(len(pages) AS INT) AS n_pages,
    CAST(list_count(pages) AS INT) AS n_text_pages,
    list_aggregate(pages, 'string_agg', chr(10)) AS text
FROM scans
"""

PAGE_NAMES = """
SELECT file_id, CAST(page AS INT) AS page_no,
    file_path[:length(file_path) - length(name)] || replace(name, '.pdf', '') AS folder,
    printf('%s/%s_%03d.pdf', folder, name, page) AS page_path
FROM (
    SELECT file_id, file_path, string_split(file_path, '/')[-1] AS name,
        unnest(range(page_count)) AS page
    FROM inbox_files WHERE suffix(file_path, '.pdf')
)
"""

TRANSCRIPTS = f"""
WITH {FILES_CTE}
SELECT file_id, file_path, {json_string("doc", "$.text")} AS transcript,
    CAST(length(transcript) AS INT) AS n_chars
FROM files WHERE suffix(file_path, '.wav')
"""

NOTE_SUMMARIES = f"""
WITH {FILES_CTE}
SELECT file_id, 'gpt-3.5-turbo' AS model, 'You are a helpful assistant.' AS system_message,
    'この文章を要約してください。「'
        || replace(replace(TRY(decode(content)), chr(13) || chr(10), chr(10)), chr(13), chr(10))
        || '」' AS user_message,
    {json_string("doc", "$.choices[0].message.content")} AS summary
FROM files WHERE suffix(file_path, '.txt') AND TRY(decode(content)) IS NOT NULL
"""

RESPONSE_TEXTS = f"""
SELECT file_id, file_path, 'recognition' AS kind, text FROM ({DOCUMENT_TEXTS})
UNION ALL SELECT file_id, file_path, 'transcript', transcript FROM ({TRANSCRIPTS})
UNION ALL (
    WITH {FILES_CTE}
    SELECT file_id, file_path, 'summary', {json_string("doc", "$.choices[0].message.content")}
    FROM files WHERE suffix(file_path, '.txt')
)
"""

SUMMARY_REQUESTS = f"""
SELECT file_id, 'gpt-3.5-turbo' AS model,
    [{{'role': 'system', 'content': 'You are a helpful assistant.'}},
        {{'role': 'user', 'content': 'この文章を要約してください。「' || text || '」'}}] AS messages
FROM (
    SELECT file_id, text FROM ({DOCUMENT_TEXTS}) WHERE suffix(file_path, '.pdf')
    UNION ALL SELECT file_id, transcript FROM ({TRANSCRIPTS})
) WHERE text <> ''
"""
