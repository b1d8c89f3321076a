-- The stream ends with the table that the batch query gives.
SELECT * FROM ${latest_bin_pick}
