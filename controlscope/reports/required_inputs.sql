-- The input lists of the enabled reports as one list.
WITH joined AS (
    SELECT count(*) AS report_count, string_agg(rpt_import_map, '|' ORDER BY rpt_code) AS input_list
    FROM report_catalog
    WHERE rpt_selected = 1 AND rpt_import_map IS NOT NULL
), tokens AS (
    SELECT count(*) AS token_count, count(DISTINCT lower(rtrim(piece, ' '))) AS distinct_tokens
    FROM joined, unnest(string_split(input_list, '|')) pieces(piece)
)
SELECT * FROM joined, tokens
