-- The clean transfers with their amount in units of 10^-18, which sum beyond 38 digits.
SELECT t.*, scaled::BIGNUM AS units FROM clean_transfers t JOIN parsed_rows USING (load_seq)
