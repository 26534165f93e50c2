"""DuckDB reference SQL for the queries on topics, authors and locations."""

from postlens.queries.common_sql import (
    BEST_SCORES_CTE,
    WORD_CHARS,
    is_clean,
    max_finite,
    mask_pseudonyms,
    scores_cte,
    tokens,
    utc_date_trunc,
)
from postlens.queries.deliveries_sql import REGION_FILTER

DAILY_TOPIC_TREND = f"""
WITH {BEST_SCORES_CTE}
SELECT report_id, {utc_date_trunc("day", "metadata.date")} AS post_day, count(*) AS messages, count(*) FILTER (hit) AS hits,
    avg(hit::INT) AS hit_share, avg(score) AS mean_score, count(DISTINCT author) FILTER (hit) AS hit_authors
FROM best WHERE metadata.date IS NOT NULL GROUP BY ALL
"""

TOPIC_OUTBREAK_ALERTS = f"""
WITH trend AS ({DAILY_TOPIC_TREND}),
baselines AS (
    SELECT today.report_id, today.post_day, today.messages, today.hits, count(past.post_day) AS base_days,
        coalesce(sum(past.messages), 0)::BIGINT AS base_messages, coalesce(sum(past.hits), 0)::BIGINT AS base_hits
    FROM trend AS today
    LEFT JOIN trend AS past ON past.report_id = today.report_id AND today.post_day - past.post_day BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT *,
    CASE WHEN base_days >= 7 AND base_hits NOT IN (0, base_messages)
        THEN (hits * base_messages - messages * base_hits) / sqrt(messages * base_hits * (base_messages - base_hits))
    END AS z_score,
    (z_score >= 3) IS TRUE AS alert
FROM baselines
"""

TOPIC_SENTIMENT_WEEKLY = f"""
WITH {BEST_SCORES_CTE}
SELECT report_id, {utc_date_trunc("week", "metadata.date")} AS week_start,
    count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS others,
    avg(mood) FILTER (hit) AS hit_mood, avg(mood) FILTER (NOT hit) AS other_mood,
    count(*) FILTER (hit AND mood < 0) AS negative_hits
FROM (SELECT *, {max_finite("polarity")} AS mood FROM best)
WHERE mood IS NOT NULL AND metadata.date IS NOT NULL GROUP BY ALL
"""

TOPIC_DRIVER_WORDS = f"""
WITH {BEST_SCORES_CTE},
totals AS (SELECT report_id, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses FROM best GROUP BY ALL),
counts AS (
    SELECT report_id, word, count(*) FILTER (hit) AS in_hits, count(*) FILTER (NOT hit) AS in_others
    FROM (SELECT report_id, hit, unnest(list_distinct(metadata.message_words)) AS word FROM best) GROUP BY ALL
)
SELECT report_id,
    (row_number() OVER (PARTITION BY report_id ORDER BY (in_hits + 1) / (in_others + 1) DESC, word))::INT AS rank_no,
    word, in_hits, in_others, ((in_hits + 1) / (hits + 2)) / ((in_others + 1) / (misses + 2)) AS lift
FROM counts JOIN totals USING (report_id) WHERE in_hits >= 3
QUALIFY rank_no <= 25
"""

REPORT_CORRELATION = f"""
WITH {BEST_SCORES_CTE}
SELECT a.report_id AS report_a, b.report_id AS report_b, count(*) AS messages,
    count(*) FILTER (a.hit AND b.hit) AS both_hits, count(*) FILTER (a.hit OR b.hit) AS either_hits,
    if(count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1, corr(a.score, b.score), NULL) AS correlation
FROM best AS a JOIN best AS b ON a._id = b._id AND a.report_id < b.report_id GROUP BY ALL
"""

AUTHOR_TOPIC_PROFILES = f"""
WITH {BEST_SCORES_CTE},
profiles AS (
    SELECT author, report_id, count(*) AS messages, count(*) FILTER (hit) AS hits, avg(score) AS mean_score,
        max(score) AS max_score, max(metadata.date) FILTER (hit) AS last_hit
    FROM best WHERE author IS NOT NULL GROUP BY ALL
)
SELECT *, hits > 0 AND row_number() OVER (PARTITION BY author ORDER BY hits DESC, report_id) = 1 AS is_main
FROM profiles
"""

AUTHOR_TOPIC_EPISODES = f"""
WITH {BEST_SCORES_CTE},
hits AS (
    SELECT author, report_id, metadata.date, score,
        epoch_us(metadata.date) - lag(epoch_us(metadata.date)) OVER in_order > 72 * 3600e6 AS after_pause
    FROM best WHERE hit AND author IS NOT NULL AND metadata.date IS NOT NULL
    WINDOW in_order AS (PARTITION BY author, report_id ORDER BY metadata.date)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY author, report_id ORDER BY date) AS episode FROM hits
)
SELECT author, report_id, min(date) AS started_at, max(date) AS ended_at, count(*) AS hits, max(score) AS peak_score
FROM numbered GROUP BY author, report_id, episode
"""

REPORT_COVERAGE = """
WITH per_message AS (
    SELECT _id, entry.id AS report_id, count(DISTINCT entry.score) FILTER (isfinite(entry.score)) AS scores
    FROM (SELECT _id, unnest(reports) AS entry FROM stored_messages) WHERE entry.id IS NOT NULL GROUP BY ALL
),
used AS (SELECT report_id, count(*) AS rows, count(*) FILTER (scores > 1) AS conflicts FROM per_message GROUP BY ALL)
SELECT coalesce(report_id, _id) AS report_id, name AS report_name,
    CASE WHEN _id IS NULL THEN 'undefined' WHEN enabled THEN 'enabled' ELSE 'disabled' END AS status,
    coalesce(rows, 0) AS covered, (SELECT count(*) FROM stored_messages) - covered AS missing,
    coalesce(conflicts, 0) AS conflicting
FROM used FULL JOIN report_defs ON report_id = _id
"""

VOCABULARY_COVERAGE = f"""
WITH looked_up AS (
    SELECT _id, {utc_date_trunc("week", "metadata.date")} AS week_start, metadata.source_import, token, word
    FROM (SELECT *, unnest(list_append(metadata.message_words, NULL)) AS token FROM stored_messages)
    LEFT JOIN word_vectors ON token = word
)
SELECT week_start, source_import, count(DISTINCT _id) AS messages,
    count(DISTINCT _id) - count(DISTINCT _id) FILTER (word IS NOT NULL) AS unscorable,
    count(token) AS tokens, count(word) AS known_tokens, count(DISTINCT token) FILTER (word IS NULL) AS unknown_words,
    count(word) / nullif(count(token), 0) AS coverage
FROM looked_up GROUP BY ALL
"""

THRESHOLD_EVALUATION = f"""
WITH {BEST_SCORES_CTE},
labels AS (
    SELECT url, avg(ill::INT) > 0.5 AS ill FROM (SELECT DISTINCT url, annotator, ill FROM annotations) AS verdicts
    GROUP BY url HAVING avg(verdicts.ill::INT) <> 0.5
),
labelled AS (
    SELECT score, ill FROM best JOIN labels ON url = metadata.url
    WHERE report_id IN (SELECT _id FROM report_defs WHERE name = 'Word vectoring')
),
counts AS (
    SELECT pct::INT AS threshold_pct,
        (SELECT count(*) FROM labelled WHERE ill AND score >= pct / 100) AS true_pos,
        (SELECT count(*) FROM labelled WHERE NOT ill AND score >= pct / 100) AS false_pos,
        (SELECT count(*) FROM labelled WHERE ill AND score < pct / 100) AS false_neg,
        (SELECT count(*) FROM labelled WHERE NOT ill AND score < pct / 100) AS true_neg
    FROM range(5, 100, 5) AS thresholds(pct)
)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM counts
"""

MENTION_GRAPH = f"""
WITH mentions AS (
    SELECT DISTINCT _id, author, metadata.date, unnest(regexp_extract_all(message, '@([{WORD_CHARS}]+)', 1)) AS mentioned
    FROM stored_messages
),
edges AS (
    SELECT author, mentioned, count(*) AS messages, max(date) AS last_at
    FROM mentions WHERE regexp_full_match(mentioned, '[0-9a-f]{{24}}') AND author <> mentioned GROUP BY ALL
)
SELECT *, EXISTS (FROM edges AS back WHERE back.author = edges.mentioned AND back.mentioned = edges.author) AS mutual
FROM edges
"""

MENTION_GROUPS = f"""
WITH RECURSIVE links AS (FROM ({MENTION_GRAPH}) WHERE mutual),
reach(author, member) AS (
    SELECT author, author FROM stored_messages WHERE author IS NOT NULL
    UNION
    SELECT reach.author, mentioned FROM reach JOIN links ON member = links.author
)
SELECT author, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.author = reach.author) AS contacts
FROM reach GROUP BY author
"""

_GEOTAGGED_POSTS = rf"""
    SELECT DISTINCT id AS key, 'post' AS type, {tokens("text")} AS words, lon, lat,
        try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') AS date
    FROM (FROM live_statuses QUALIFY received_at = min(received_at) OVER (PARTITION BY id))
    JOIN ({REGION_FILTER}) USING (id, received_at)
    WHERE lang = 'nl' AND matched_by = 'point' AND date IS NOT NULL AND {is_clean(mask_pseudonyms("text"))}
        AND regexp_full_match(created_at, '\w{{3}} \w{{3}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}')"""

REGIONAL_TOPIC_GRID = f"""
WITH {scores_cte(_GEOTAGGED_POSTS)}
SELECT report_id, {utc_date_trunc("week", "date")} AS week_start, floor(lon * 4)::INT AS cell_x, floor(lat * 4)::INT AS cell_y,
    count(*) AS posts, count(*) FILTER (score >= 0.4) AS hits, avg(score) AS mean_score
FROM scores GROUP BY ALL
"""
