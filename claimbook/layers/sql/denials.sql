-- Each claim's latest denial notice.
SELECT DISTINCT ON (claim_id) * FROM claim_denials ORDER BY claim_id, denial_id DESC
