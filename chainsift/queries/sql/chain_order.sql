-- Every transfer with its place in chain order.
SELECT *, row_number() OVER (
    ORDER BY ts, block_number NULLS FIRST, log_index NULLS FIRST, load_seq) AS place
FROM clean_transfers
