"""DuckDB reference SQL for the expected results of the corpus and word model queries."""

from postlens.queries.common_sql import COSINE_SIMILARITY, TOPICS_CTE

_ARTICLES = r"""
uncommented AS (
    SELECT id, title, regexp_replace(coalesce(revision.text, ''), '<!--.*?-->', '', 'gs') AS text
    FROM wiki_pages WHERE ns = 0 AND redirect IS NULL
),
peeled AS (
    SELECT id, title, regexp_replace(regexp_replace(text, '<ref[^<>]*/>', '', 'g'), '<ref.*?</ref>', '', 'gs') AS text
    FROM uncommented
    UNION
    SELECT id, title, regexp_replace(text, '\{\{[^{}]*\}\}', '', 'g') FROM peeled
),
untagged AS (
    SELECT id, title, regexp_replace(regexp_replace(text, '</?[A-Za-z][^<>]*>', '', 'g'), '\[http[^ \]]*', '', 'g')
        AS text
    FROM peeled WHERE NOT regexp_matches(peeled.text, '\{\{[^{}]*\}\}')
),
prose AS (
    SELECT id, title, lower(regexp_replace(text, '\[\[([^\[\]]*\|)?([^\[\]|]*)\]\]', '\2', 'g')) AS text FROM untagged
),
articles AS (
    SELECT id, title, [run FOR run IN regexp_extract_all(text, '\p{L}+') IF length(run) BETWEEN 2 AND 15] AS words
    FROM prose WHERE len(words) >= 50
),
tokens AS (SELECT id, unnest(words) AS word FROM articles)"""

_DICTIONARY = """
dictionary AS (
    SELECT word, row_number() OVER (ORDER BY spread DESC, word) - 1 AS word_id, spread AS articles
    FROM (SELECT word, count(DISTINCT id) AS spread FROM tokens GROUP BY word)
    WHERE spread >= 20 AND spread * 10 <= (SELECT count(*) FROM articles)
    QUALIFY word_id < 100000
)"""

WIKI_CORPUS = f"""
WITH RECURSIVE {_ARTICLES}
SELECT id, title, len(words) AS n_words, array_to_string(words, ' ') AS words FROM articles
"""

VOCABULARY_COUNTS = f"""
WITH RECURSIVE {_ARTICLES}
SELECT word, count(*) AS occurrences FROM tokens GROUP BY word HAVING count(*) >= 10
"""

CORPUS_DICTIONARY = (
    f"WITH RECURSIVE {_ARTICLES}, {_DICTIONARY} SELECT * FROM dictionary"
)

WIKI_TFIDF = f"""
WITH RECURSIVE {_ARTICLES}, {_DICTIONARY},
counts AS (
    SELECT id, word, word_id, count(*) AS occurrences,
        count(*) * log2((SELECT count(*) FROM articles) / dictionary.articles) AS raw
    FROM tokens JOIN dictionary USING (word) GROUP BY id, word, word_id, dictionary.articles
)
SELECT id, word, word_id, occurrences, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM counts
"""

SEED_SUGGESTIONS = f"""
WITH {TOPICS_CTE},
rated AS (SELECT report_id, word, {COSINE_SIMILARITY} AS similarity FROM axes JOIN topics USING (axis) GROUP BY ALL)
SELECT report_id, (row_number() OVER (PARTITION BY report_id ORDER BY round(similarity, 9) DESC, word))::INT AS rank_no,
    word, similarity
FROM rated ANTI JOIN seeds USING (report_id, word)
QUALIFY rank_no <= 20
"""
