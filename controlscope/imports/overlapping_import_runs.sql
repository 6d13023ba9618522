-- How many other runs on its system and client each run overlaps.
WITH runs AS (
    SELECT * FROM import_runs WHERE htr_date_start < htr_date_end
)
SELECT run.htr_id, count(*) AS overlap_count,
       count(*) FILTER (other.htr_date_start < run.htr_date_start) AS earlier_count
FROM runs run
JOIN runs other
  ON lower(rtrim(run.htr_idsyst_target, ' ')) = lower(rtrim(other.htr_idsyst_target, ' '))
 AND lower(rtrim(run.htr_mandant_target, ' ')) = lower(rtrim(other.htr_mandant_target, ' '))
 AND run.htr_id <> other.htr_id
 AND run.htr_date_start < other.htr_date_end AND other.htr_date_start < run.htr_date_end
GROUP BY ALL
