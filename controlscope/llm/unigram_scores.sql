-- Each document's tokens, and its log10 probability by the smoothed counts of the training tokens.
-- held_out is a table of the doc_id that are not learned from.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^ \t-\r]+'
           ), '')) AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, n
