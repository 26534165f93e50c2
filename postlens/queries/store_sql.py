"""DuckDB reference SQL for the expected results of the store and report table queries."""

from postlens.queries.common_sql import (
    BEST_SCORES_CTE,
    TOPICS_CTE,
    join_words,
    scores_cte,
    utc_date_trunc,
)

_STORED_SCORES = scores_cte(
    "SELECT _id AS key, metadata.type, metadata.message_words AS words, coalesce(reports, []) AS reports "
    "FROM stored_messages"
)

INITIALIZE_REPORTS = f"""
WITH supplied(name, enabled, type, parameters) AS (VALUES
    ('Word vectoring', true, NULL, ['ziek', 'griep', 'verkouden', 'keelpijn', 'spierpijn', 'koorts', 'hoesten']),
    ('Examens', true, 'wordvec', ['school', 'examen'])
),
merged AS (
    SELECT name, _id, coalesce(s.enabled, r.enabled) AS enabled, coalesce(s.type, r.type) AS type, mode,
        coalesce(s.parameters, r.parameters) AS parameters
    FROM report_defs AS r FULL JOIN supplied AS s USING (name)
)
SELECT name, _id AS kept_id, enabled, type, mode, if(parameters IS NULL, NULL, {join_words("parameters", "|")}) AS seeds
FROM merged
"""

CHECK_REPORTS = f"""
WITH vocabulary AS (SELECT coalesce(list(word), []) AS words FROM word_vectors),
reports AS (SELECT *, (FROM vocabulary) AS words, coalesce(type, 'wordvec') AS kind FROM report_defs)
SELECT _id AS report_id, name,
    if(enabled AND kind IN ('wordvec', 'nlp'), kind, NULL) AS analyser,
    enabled IS NOT NULL AND parameters IS NOT NULL AND list_count(parameters) = len(parameters)
        AND kind IN ('wordvec', 'age') AS schema_valid,
    coalesce(len([p FOR p IN parameters IF list_contains(words, p)]), 0) AS known_seeds,
    {join_words("list_sort(list_distinct([p FOR p IN parameters IF NOT list_contains(words, p)]))", "|")} AS unknown_seeds,
    (analyser = 'nlp' OR (analyser = 'wordvec' AND known_seeds > 0)) IS TRUE AS runnable
FROM reports
"""

MESSAGE_UPSERT = """
WITH copies AS (
    SELECT metadata.url, * FROM (FROM stored_messages UNION ALL BY NAME FROM save_queue) WHERE metadata.url IS NOT NULL
),
firsts AS (FROM copies QUALIFY row_number() OVER (PARTITION BY url ORDER BY _id NULLS LAST, arrival) = 1),
results AS (
    SELECT url, entry.id AS report_id, count(*) AS entries,
        max(entry.score) FILTER (isfinite(entry.score)) AS best_score
    FROM (SELECT DISTINCT url, unnest(reports) AS entry FROM copies) WHERE entry IS NOT NULL
    GROUP BY ALL
)
SELECT url, report_id, author, message, metadata.date AS posted_at, metadata.source_import,
    coalesce(entries, 0) AS entries, best_score
FROM firsts LEFT JOIN results USING (url)
"""

COMPACT_STORE = f"""
WITH records AS (
    SELECT min(_id) AS _id, first({utc_date_trunc("day", "metadata.date")} ORDER BY _id) AS post_day, count(*) AS copies,
        len(list_distinct(flatten(list(reports)))) AS entries
    FROM stored_messages WHERE metadata.url IS NOT NULL GROUP BY metadata.url
)
SELECT post_day, count(*) AS messages, sum(copies - 1)::BIGINT AS merged_away, sum(entries)::BIGINT AS entries,
    min(_id) AS first_id
FROM records GROUP BY post_day
"""

TOP_MESSAGES = f"""
WITH {BEST_SCORES_CTE}
SELECT report_id, name AS report_name,
    (row_number() OVER (PARTITION BY report_id ORDER BY score DESC, metadata.url NULLS LAST, best._id))::INT AS rank_no,
    best._id AS message_id, metadata.url, message, score
FROM best JOIN report_defs ON report_id = report_defs._id
WHERE score >= 0.2
QUALIFY rank_no <= 100
"""

MESSAGES_BETWEEN = """
SELECT row_number() OVER (ORDER BY metadata.date, _id) AS seq_no, _id AS message_id, metadata.date AS posted_at,
    metadata.url, author, message
FROM stored_messages
WHERE metadata.date >= TIMESTAMPTZ '2018-01-08 00:00:00+00' AND metadata.date < TIMESTAMPTZ '2018-01-15 00:00:00+00'
"""

LOOKUP_BY_URL = """
SELECT _id AS message_id, metadata.url, metadata.date AS posted_at, author, message,
    coalesce(len(reports), 0) AS entries
FROM stored_messages WHERE metadata.url IN (SELECT url FROM annotations)
"""

MESSAGE_VECTORS = f"""
WITH {TOPICS_CTE},
known AS (
    SELECT * FROM (
        SELECT _id, generate_subscripts(metadata.message_words, 1) AS place, unnest(metadata.message_words) AS word
        FROM stored_messages
    ) SEMI JOIN word_vectors USING (word)
),
means AS (SELECT _id, axis, avg(x) AS x FROM known JOIN axes USING (word) GROUP BY ALL)
SELECT _id AS message_id, {join_words("words")} AS scored_words, coalesce(len(words), 0) AS n_known, vector
FROM stored_messages
LEFT JOIN (SELECT _id, list(word ORDER BY place) AS words FROM known GROUP BY _id) USING (_id)
LEFT JOIN (SELECT _id, list(x ORDER BY axis) AS vector FROM means GROUP BY _id) USING (_id)
"""

RESCORE_STORE = f"""
WITH {_STORED_SCORES},
compared AS (SELECT *, [entry FOR entry IN reports IF entry.id = report_id] AS earlier FROM scores)
SELECT key AS message_id, report_id, score AS new_score,
    list_max([entry.score FOR entry IN earlier IF isfinite(entry.score)]) AS old_score,
    [1 FOR entry IN earlier IF entry.score = score AND entry.scored_words = scored_words
        AND entry.polarity IS NULL AND entry.subjectivity IS NULL] = [] AS added,
    len(earlier) + added::INT AS entries
FROM compared
"""

BACKFILL_MISSING_RESULTS = f"""
WITH {_STORED_SCORES}
SELECT key AS message_id, report_id, score, {join_words("scored_words")} AS scored_words
FROM scores WHERE [1 FOR entry IN reports IF entry.id = report_id] = []
"""

MODEL_DRIFT = f"""
SELECT report_id, count(*) AS messages, avg(old_score) AS mean_old, avg(new_score) AS mean_new,
    avg(abs(new_score - old_score)) AS mean_change,
    count(*) FILTER (old_score < 0.4 AND new_score >= 0.4) AS gained,
    count(*) FILTER (old_score >= 0.4 AND new_score < 0.4) AS lost
FROM ({RESCORE_STORE}) WHERE old_score IS NOT NULL GROUP BY report_id
"""
