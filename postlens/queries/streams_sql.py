"""DuckDB reference SQL for the final results of the streaming queries, computed over the full tables."""

from postlens.queries.common_sql import DISTINCT_POSTS, max_finite, scores_cte
from postlens.queries.store_sql import MESSAGE_UPSERT

_DELIVERED_BEST = """
best AS (
    SELECT url, entry.id AS report_id, max(entry.score) AS score
    FROM (SELECT metadata.url, unnest(reports) AS entry FROM save_queue)
    WHERE url IS NOT NULL AND entry.id IS NOT NULL AND isfinite(entry.score)
    GROUP BY ALL
)"""

SAVER_STREAM_UPSERT = MESSAGE_UPSERT

HOURLY_TOPIC_STREAM = f"""
WITH {scores_cte(DISTINCT_POSTS)}
SELECT report_id, to_timestamp(floor(epoch_us(date) / 3600e6) * 3600) AS hour_start, count(*) AS posts,
    count(*) FILTER (score >= 0.4) AS hits, avg(score) AS mean_score
FROM scores WHERE date IS NOT NULL GROUP BY ALL
"""

AUTHOR_PROFILE_STREAM = f"""
WITH {_DELIVERED_BEST},
posts AS (SELECT metadata.url, first(author ORDER BY arrival) AS author FROM save_queue GROUP BY ALL)
SELECT author, report_id, count(*) AS posts, count(*) FILTER (score >= 0.4) AS hits, avg(score) AS mean_score,
    max(score) AS max_score
FROM posts JOIN best USING (url) WHERE author IS NOT NULL GROUP BY ALL
"""

TOP_MESSAGES_STREAM = f"""
WITH {_DELIVERED_BEST}
SELECT report_id, (row_number() OVER (PARTITION BY report_id ORDER BY score DESC, url))::INT AS rank_no, url, score
FROM best QUALIFY rank_no <= 20
"""

ANALYSIS_PAIRING_STREAM = f"""
WITH posts AS (
    SELECT metadata.url, count(*) AS deliveries,
        min(arrival) FILTER ({max_finite("score")} IS NOT NULL) AS topic_arrival,
        min(arrival) FILTER ({max_finite("polarity")} IS NOT NULL) AS sentiment_arrival,
        max({max_finite("score")}) AS top_score, max({max_finite("polarity")}) AS polarity
    FROM save_queue WHERE metadata.url IS NOT NULL GROUP BY metadata.url
)
SELECT *, CASE
    WHEN topic_arrival IS NOT NULL AND sentiment_arrival IS NOT NULL THEN 'complete'
    WHEN topic_arrival IS NOT NULL THEN 'topic_only'
    WHEN sentiment_arrival IS NOT NULL THEN 'sentiment_only'
    ELSE 'none' END AS status
FROM posts
"""

LATEST_FEED_STREAM = """
SELECT batch_no, count(*) OVER (PARTITION BY batch_no) AS deliveries, arrival, metadata.url, author, message,
    coalesce(len(reports), 0) AS entries
FROM (SELECT *, (row_number() OVER (ORDER BY arrival) - 1) // 100 AS batch_no FROM save_queue)
QUALIFY arrival = max(arrival) OVER (PARTITION BY batch_no)
"""
