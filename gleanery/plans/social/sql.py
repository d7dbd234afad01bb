"""DuckDB SQL equivalents of the social network jobs."""

from gleanery.plans.sql import json_array, json_string, valid_json

HOME_TIMELINES = """
WITH sources(reader_id, author_id) AS (
    SELECT user_id, user_id FROM social_users
    UNION SELECT user_id, followee_id FROM social_users JOIN social_follows ON user_id = follower_id
)
SELECT reader_id,
    CAST(row_number() OVER (PARTITION BY reader_id ORDER BY created_at DESC, post_id DESC) AS INT)
        AS position,
    post_id, author_id, created_at, text
FROM sources JOIN (SELECT DISTINCT * FROM social_posts) ON user_id = author_id
QUALIFY position <= 20
"""

LATEST_FOLLOWEES = """
SELECT users.user_id, followee_id, followees.created_at AS followee_created_at
FROM social_users users
    LEFT JOIN (
        SELECT * FROM social_follows QUALIFY row_number() OVER (
            PARTITION BY follower_id ORDER BY followed_at DESC NULLS LAST, followee_id DESC) = 1
    ) ON follower_id = users.user_id
    LEFT JOIN social_users followees ON followees.user_id = followee_id
"""

MENTIONED_PROFILES = """
WITH mentions AS (
        SELECT DISTINCT post_id, lower(regexp_extract(parts[i], '^[A-Za-z0-9_]+')) AS handle
        FROM (
            SELECT post_id, parts, generate_subscripts(parts, 1) AS i
            FROM (SELECT post_id, string_split(text, '@') AS parts FROM social_posts)
        ) WHERE i > 1 AND NOT regexp_matches(parts[i - 1], '[A-Za-z0-9_]$') AND handle <> ''
    ),
    profiles AS (
        SELECT translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                AS handle,
            user_id, entities
        FROM social_users QUALIFY row_number() OVER (PARTITION BY handle ORDER BY user_id) = 1
    )
SELECT post_id, handle, user_id, entities FROM mentions LEFT JOIN profiles USING (handle)
"""

PROFILE_LINKS = f"""
WITH users AS (SELECT *, {valid_json("entities")} AS doc FROM social_users),
    sections AS (
        SELECT *, 'url' AS section, {json_array("doc", "$.url.urls")} AS links FROM users
        UNION ALL SELECT *, 'description', {json_array("doc", "$.description.urls")} FROM users
    )
SELECT user_id, section, pos, screen_name, {json_string("link", "$.url")} AS url,
    {json_string("link", "$.expanded_url")} AS expanded_url
FROM (
    SELECT *, CAST(generate_subscripts(links, 1) - 1 AS INT) AS pos, unnest(links) AS link
    FROM sections
)
"""
