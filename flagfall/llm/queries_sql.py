"""DuckDB SQL for the query columns that do not require a trained model."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no CRC-32 function, so the held-out document ids are read from a ``held_out`` table.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out) AS held_out,
           unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, held_out, n
"""

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
following AS (
    SELECT doc_id, place,
           string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
           ) AS text
    FROM placed
),
phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
),
found AS (SELECT doc_id, place, label FROM following JOIN phrases ON starts_with(text, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""
