-- uses: remittance_segments
WITH transactions AS (
    SELECT file_id, transaction_no, landed_at,
           first(e ORDER BY place) FILTER (tag = 'TRN') AS trn,
           first(e ORDER BY place) FILTER (tag = 'BPR') AS bpr,
           first(amounts[2] ORDER BY place) FILTER (tag = 'BPR') AS deposit_amount,
           count(*) FILTER (is_loaded_claim) AS loaded_claims,
           count(*) FILTER (tag = 'CLP' AND NOT is_loaded_claim) AS rejected_claims,
           coalesce(sum(amounts[4]) FILTER (is_loaded_claim), 0) AS paid,
           coalesce(sum(list_sum(amounts[4:14:2])) FILTER (tag = 'PLB'), 0) AS withheld,
           max(e[1]) FILTER (tag = 'SE') AS stated_count, count(*) AS segments
    FROM remittance_segments
    GROUP BY ALL
)
SELECT file_id, transaction_no, trn[3] AS payer_id, trn[2] AS trace_number,
       CASE WHEN regexp_full_match(bpr[16], '\d{8}') AND bpr[16] >= '0001'
            THEN try_strptime(bpr[16], '%Y%m%d')::DATE END AS payment_date,
       bpr[4] AS payment_method, deposit_amount, loaded_claims, rejected_claims,
       paid::DECIMAL(18, 2) AS claims_paid, withheld::DECIMAL(18, 2) AS provider_adjustments,
       (deposit_amount + withheld - paid)::DECIMAL(18, 2) AS imbalance,
       coalesce(ltrim(stated_count, '0') = segments::VARCHAR, false) AS segment_count_ok,
       trn[2] IS NOT NULL AND trn[3] IS NOT NULL
           AND row_number() OVER (PARTITION BY trn[2], trn[3] ORDER BY landed_at, file_id, transaction_no) > 1
           AS is_resent
FROM transactions
