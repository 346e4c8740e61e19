-- uses: dedupe_claims, merge_upsert
WITH merged AS (
    SELECT count(*) AS total, count(*) FILTER (merge_action = 'inserted') AS inserted,
           count(*) FILTER (merge_action = 'updated') AS updated,
           count(c.claim_id) FILTER (merge_action = 'updated' OR c.load_timestamp IS NULL) AS undone
    FROM merge_upsert LEFT JOIN dedupe_claims c USING (claim_id)
), listing(version, operation, row_count, rows_inserted, rows_updated, rows_deleted) AS (
    SELECT 0, 'write', count(*), count(*), 0, 0 FROM dedupe_claims
    UNION ALL SELECT 1, 'update', count(*), 0, count(*) - count(load_timestamp), 0 FROM dedupe_claims
    UNION ALL SELECT 2, 'merge', total, inserted, updated, 0 FROM merged
    UNION ALL SELECT 3, 'restore', total - inserted, 0, undone, inserted FROM merged
)
SELECT * FROM listing
