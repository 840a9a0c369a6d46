SELECT * FROM counterparty_ranks WHERE count_rank <= 10 OR amount_rank <= 10
