-- The greedy plan, taking one candidate of each name per step of the recursion.
WITH RECURSIVE offers AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY product_name ORDER BY receiver_sold DESC, value DESC, donor, receiver, barcode
        ) AS turn,
        max(donor_stock) OVER (PARTITION BY product_name, donor) AS donor_budget,
        max(month_need - receiver_stock) OVER (PARTITION BY product_name, receiver) AS receiver_budget
    FROM move_candidates
), steps AS (
    SELECT DISTINCT
        product_name, 0::BIGINT AS turn, 0::BIGINT AS taken, 0::BIGINT AS worth, 0::BIGINT AS donor_left,
        []::STRUCT(donor VARCHAR, receiver VARCHAR, units BIGINT)[] AS made
    FROM offers
    UNION ALL
    SELECT
        product_name, turn, taken, worth, can_give - taken,
        list_append(made, {donor: donor, receiver: receiver, units: if(worth >= 150, taken, 0)})
    FROM (
        SELECT *, least(move_qty, can_give, can_take) AS taken, round_even(value * taken / move_qty, 0)::BIGINT AS worth
        FROM (
            SELECT
                o.*, made,
                donor_budget - coalesce(list_sum([m.units FOR m IN made IF m.donor = o.donor]), 0) AS can_give,
                receiver_budget - coalesce(list_sum([m.units FOR m IN made IF m.receiver = o.receiver]), 0) AS can_take
            FROM steps s
            JOIN offers o ON o.product_name = s.product_name AND o.turn = s.turn + 1
        )
    )
)
SELECT
    barcode, donor, receiver, product_name, receiver_sold,
    move_qty AS suggested_qty, taken AS move_qty, worth AS value, donor_left
FROM steps
JOIN offers USING (product_name, turn)
WHERE worth >= 150
