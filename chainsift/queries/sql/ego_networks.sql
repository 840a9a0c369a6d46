WITH members AS (
    SELECT DISTINCT address AS centre, unnest([address, counterparty]) AS wallet
    FROM transfer_legs JOIN investigated_wallets USING (address)
    WHERE place <= 5
)
SELECT s.centre, src, dst, total_amount, tx_count, s.centre IN (src, dst) AS touches_centre
FROM directed_edges
JOIN members s ON s.wallet = src JOIN members d ON d.wallet = dst AND d.centre = s.centre
