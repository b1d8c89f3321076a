-- The stream ends with the table that the batch job makes.
SELECT * FROM ${invoice_first_printer}
