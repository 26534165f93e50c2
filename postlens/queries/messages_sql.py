"""DuckDB reference SQL for the queries over raw messages."""

from postlens.queries.common_sql import (
    DISTINCT_POSTS,
    IS_DUTCH,
    IS_NOT_RETWEET,
    WORD_CHARS,
    is_clean,
    join_words,
    mask_pseudonyms,
    scores_cte,
    tokens,
    utc_date_trunc,
)

CLEAN_MESSAGES = f"""
SELECT arrival, metadata.url, coalesce(message, '') AS message
FROM incoming_messages WHERE metadata IS NOT NULL AND {is_clean("coalesce(message, '')")}
"""

CLEAN_BY_RETWEET_MARKER = f"""
SELECT arrival, metadata.url, {join_words(tokens("message"))} AS words
FROM incoming_messages WHERE metadata IS NOT NULL AND {IS_NOT_RETWEET}
"""

TOKENIZE_MESSAGES = f"""
SELECT arrival, lower(coalesce(message, '')) AS message, {join_words("tokens")} AS words, len(tokens) AS n_words
FROM (SELECT *, {tokens("message")} AS tokens FROM incoming_messages)
"""

CUSTOM_STAGE_HASHTAGS = f"""
WITH tagged AS (
    SELECT arrival, metadata.url, regexp_extract_all(lower(message), '#([{WORD_CHARS}]+)', 1) AS tags FROM incoming_messages
)
SELECT arrival, url, {join_words("firsts")} AS hashtags, len(firsts) AS n_hashtags
FROM (SELECT *, [tag FOR tag, place IN tags IF list_position(tags, tag) = place] AS firsts FROM tagged)
WHERE len(firsts) > 0
"""

TOPIC_SCORES = f"""
WITH {scores_cte(f"SELECT arrival AS key, metadata.type, {tokens('message')} AS words FROM incoming_messages")}
SELECT key AS arrival, report_id, score, {join_words("scored_words")} AS scored_words FROM scores
"""

SENTIMENT_SCORES = f"""
WITH tokens AS (
    SELECT arrival, lang, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT arrival, lower(left(metadata.lang, 2)) AS lang, {tokens("message")} AS words FROM incoming_messages)
),
in_context AS (
    SELECT *, lag(role) OVER reading AS before, lag(role, 2) OVER reading AS two_before,
        lag(intensity) OVER reading AS strength
    FROM tokens LEFT JOIN sentiment_lexicon USING (lang, word)
    WINDOW reading AS (PARTITION BY arrival ORDER BY place)
),
terms AS (
    SELECT *, if(before = 'intensifier', coalesce(strength, 1), 1) AS factor,
        if(before = 'negator' OR (before = 'intensifier' AND two_before = 'negator'), -0.5, 1) AS turn
    FROM in_context WHERE role = 'term'
),
moods AS (
    SELECT arrival, avg(greatest(-1, least(1, coalesce(polarity, 0) * factor)) * turn) AS polarity,
        avg(greatest(0, least(1, coalesce(subjectivity, 0) * factor))) AS subjectivity
    FROM terms GROUP BY arrival
),
pairs AS (
    SELECT arrival, unnest((SELECT list(r) FROM report_defs AS r WHERE enabled AND type = 'nlp')) AS report
    FROM incoming_messages
)
SELECT arrival, report._id AS report_id,
    if(report.mode = 'sentiment', coalesce(polarity, 0), NULL) AS polarity,
    if(report.mode = 'sentiment', coalesce(subjectivity, 0), NULL) AS subjectivity
FROM pairs LEFT JOIN moods USING (arrival)
"""

ANALYSER_FAN_OUT = f"""
WITH entries AS (
    SELECT DISTINCT metadata.url, results.* EXCLUDE (arrival)
    FROM incoming_messages JOIN (
        SELECT *, 'wordvec' AS analyser FROM ({TOPIC_SCORES})
        UNION ALL BY NAME
        SELECT *, 'nlp' AS analyser FROM ({SENTIMENT_SCORES})
    ) AS results USING (arrival)
    WHERE metadata.url IS NOT NULL AND {IS_DUTCH} AND {is_clean(mask_pseudonyms("message"))}
)
SELECT url, report_id, analyser,
    count(DISTINCT (round(score, 12), scored_words, polarity, subjectivity)) AS entries,
    max(score) AS score, max(polarity) AS polarity, max(subjectivity) AS subjectivity
FROM entries GROUP BY ALL
"""

TOP_POSTS_FOR_TOPIC = f"""
WITH {scores_cte(DISTINCT_POSTS)}
SELECT report_id, name AS report_name,
    (row_number() OVER (PARTITION BY report_id ORDER BY round(score, 9) DESC, key))::INT AS rank_no,
    key AS url, score, {join_words("scored_words")} AS scored_words
FROM scores JOIN report_defs ON report_id = _id
QUALIFY rank_no <= 100
"""

CLEANING_FUNNEL = f"""
WITH tested AS (
    SELECT *, CASE
        WHEN metadata IS NULL THEN 'no_metadata'
        WHEN {IS_DUTCH} IS NOT TRUE THEN 'not_dutch'
        WHEN contains(lower({mask_pseudonyms("message")}), 'rt') THEN 'retweet'
        WHEN contains({mask_pseudonyms("message")}, 'http') THEN 'link'
        WHEN metadata.url IS NULL THEN 'no_url' END AS dropped
    FROM incoming_messages
),
outcomes AS (
    SELECT metadata.source_import, {utc_date_trunc("day", "metadata.date")} AS post_day,
        coalesce(dropped, if(arrival = min(arrival) OVER (PARTITION BY metadata.url, dropped), 'saved', 'repeated'))
            AS outcome
    FROM tested
)
SELECT source_import, post_day, count(*) AS received,
    count(*) FILTER (outcome = 'no_metadata') AS no_metadata, count(*) FILTER (outcome = 'not_dutch') AS not_dutch,
    count(*) FILTER (outcome = 'retweet') AS retweet, count(*) FILTER (outcome = 'link') AS link,
    count(*) FILTER (outcome = 'no_url') AS no_url, count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'saved') AS saved
FROM outcomes GROUP BY ALL
"""

RETWEET_RULE_LOSSES = f"""
WITH posts AS (
    SELECT list_distinct([token FOR token IN {tokens("message")} IF contains(token, 'rt')]) AS words
    FROM incoming_messages WHERE {IS_DUTCH} AND {IS_NOT_RETWEET}
)
SELECT word, count(*) AS messages, count(*) FILTER (alone) AS sole_cause,
    (word IN (SELECT unnest(parameters) FROM report_defs WHERE enabled)) IS TRUE AS is_seed
FROM (SELECT unnest(words) AS word, len(words) = 1 AS alone FROM posts)
GROUP BY word
"""
