-- Every transfer as seen from each of its two ends.
SELECT src AS address, dst AS counterparty, true AS is_out, * FROM exact_transfers
UNION ALL
SELECT dst, src, false, * FROM exact_transfers
