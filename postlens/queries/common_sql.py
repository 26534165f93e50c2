"""DuckDB SQL fragments shared by the reference queries."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"


def tokens(text: str) -> str:
    """Return SQL that tokenises `text` into lowercase words, excluding URLs and mentions."""
    normalised = f"regexp_replace(lower(coalesce({text}, '')), '(https?://|@)[^{WHITESPACE_CHARS}]+', ' ', 'g')"
    return f"regexp_extract_all({normalised}, '[{WORD_CHARS}]+-?[{WORD_CHARS}]*')"


def mask_pseudonyms(text: str) -> str:
    """Return SQL that replaces each mentioned name with a hex digit, as a placeholder for its pseudonym."""
    return f"regexp_replace(coalesce({text}, ''), '@[{WORD_CHARS}]+', '@0', 'g')"


def is_clean(text: str) -> str:
    """Return a SQL predicate that checks `text` contains neither 'rt' (case-insensitive) nor 'http'."""
    return f"NOT contains(lower({text}), 'rt') AND NOT contains({text}, 'http')"


def join_words(words: str, separator: str = " ") -> str:
    """Return SQL that joins a list into a string; a null or empty list gives an empty string."""
    return f"coalesce(array_to_string({words}, '{separator}'), '')"


def utc_date_trunc(unit: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start date of its UTC day or week."""
    return f"date_trunc('{unit}', make_timestamp(epoch_us({timestamp})))::DATE"


def max_finite(metric: str) -> str:
    """Return SQL for the maximum finite value of `metric` in a row's `reports` array."""
    return (
        f"list_max([entry.{metric} FOR entry IN reports IF isfinite(entry.{metric})])"
    )


IS_DUTCH = "contains(metadata.lang, 'nl')"
IS_NOT_RETWEET = f"NOT regexp_matches(coalesce(message, ''), '^[{WHITESPACE_CHARS}]*[Rr][Tt]($|[^{WORD_CHARS}])')"

# Clean Dutch messages deduplicated by URL, keeping the first arrival. Used as input to `scores_cte`.
DISTINCT_POSTS = f"""
    SELECT metadata.url AS key, metadata.type, {tokens("message")} AS words, metadata.date
    FROM incoming_messages
    WHERE metadata.url IS NOT NULL AND {IS_DUTCH} AND {is_clean(mask_pseudonyms("message"))}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY metadata.url)"""

# The highest score per stored message and report.
BEST_SCORES_CTE = """
best AS (
    SELECT stored_messages.*, report_id, score, score >= 0.4 AS hit
    FROM stored_messages JOIN (
        SELECT _id, entry.id AS report_id, max(entry.score) AS score
        FROM (SELECT _id, unnest(reports) AS entry FROM stored_messages)
        WHERE entry.id IS NOT NULL AND isfinite(entry.score)
        GROUP BY ALL
    ) USING (_id)
)"""

# The in-vocabulary seed words of each active report, and their mean vector with one row per dimension.
TOPICS_CTE = """
axes AS (SELECT word, generate_subscripts(vector, 1) AS axis, unnest(vector)::DOUBLE AS x FROM word_vectors),
seeds AS (
    SELECT * FROM (
        SELECT _id AS report_id, unnest(parameters) AS word
        FROM report_defs WHERE enabled AND coalesce(type, 'wordvec') = 'wordvec'
    ) SEMI JOIN word_vectors USING (word)
),
topics AS (SELECT report_id, axis, avg(x) AS y FROM seeds JOIN axes USING (word) GROUP BY ALL)"""

COSINE_SIMILARITY = "coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0)"


def scores_cte(texts_sql: str) -> str:
    """Return CTEs defining `scores`, which scores each row of `texts_sql` (`key`, `type`, `words`) for every topic."""
    return f"""{TOPICS_CTE},
texts AS ({texts_sql}),
known AS (
    SELECT * FROM (SELECT key, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    SEMI JOIN word_vectors USING (word)
),
cosines AS (
    SELECT key, report_id, {COSINE_SIMILARITY} AS cosine
    FROM (SELECT key, axis, avg(x) AS x FROM known JOIN axes USING (word) GROUP BY ALL) JOIN topics USING (axis)
    GROUP BY ALL
),
scores AS (
    SELECT pairs.*, coalesce(known_words, []) AS scored_words,
        coalesce(cosine * 15 * n / (15 * n + 1), 0) / if(type = 'comment', 2, 1) AS score
    FROM (SELECT *, unnest((SELECT list(DISTINCT report_id) FROM seeds)) AS report_id FROM texts) AS pairs
    LEFT JOIN (SELECT key, list(word ORDER BY place) AS known_words, count(*) AS n FROM known GROUP BY key) USING (key)
    LEFT JOIN cosines USING (key, report_id)
)"""
