-- Size and budget breaches of the candidates and of the plan.
WITH moves AS (
    SELECT 'candidates' AS stage, product_name, donor, receiver, move_qty, value FROM move_candidates
    UNION ALL
    SELECT 'plan', product_name, donor, receiver, move_qty, value FROM move_plan
), judged AS (
    SELECT
        *,
        sum(move_qty) OVER (PARTITION BY stage, product_name, donor) > (
            SELECT max(donor_stock) FROM move_candidates c WHERE c.product_name = m.product_name AND c.donor = m.donor
        ) AS overdrawn,
        sum(move_qty) OVER (PARTITION BY stage, product_name, receiver) > (
            SELECT max(month_need - receiver_stock)
            FROM move_candidates c
            WHERE c.product_name = m.product_name AND c.receiver = m.receiver
        ) AS overfilled
    FROM moves m
)
SELECT
    stage, count(donor) AS pairs, count(DISTINCT product_name) AS products,
    count(DISTINCT (donor, product_name)) FILTER (donor IS NOT NULL) AS donors_used,
    coalesce(sum(move_qty), 0)::BIGINT AS quantity, coalesce(sum(value), 0)::BIGINT AS value,
    count(*) FILTER (move_qty <= 0) AS zero_moves,
    count(DISTINCT (donor, product_name)) FILTER (overdrawn) AS overdrawn_donors,
    count(DISTINCT (receiver, product_name)) FILTER (overfilled) AS overfilled_receivers
FROM (VALUES ('candidates'), ('plan')) AS stages(stage)
LEFT JOIN judged USING (stage)
GROUP BY stage
