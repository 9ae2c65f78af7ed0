WITH RECURSIVE links AS (
    SELECT unnest([run_a, run_b]) AS run_id, unnest([run_b, run_a]) AS other
    FROM entry_overlap_pairs
), reach AS (
    SELECT DISTINCT run_id AS origin, run_id FROM utc_entries JOIN test_runs USING (run_id)
    UNION
    SELECT origin, other FROM reach JOIN links USING (run_id)
)
SELECT run_id, min(origin) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.run_id = reach.run_id) AS n_links
FROM reach GROUP BY run_id
