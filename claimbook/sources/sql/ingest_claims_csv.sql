-- uses: landed_claims
SELECT * EXCLUDE (line_no) FROM landed_claims
