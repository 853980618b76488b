-- The lines of complete batches. kind is the domain on ok lines and null on the others.
SELECT
    line_id, dt, batch_id, doc, kind: if(verdict = 'ok', domain, NULL),
    customer_id: doc ->> 'customer_id', account_id: doc ->> 'account_id'
FROM parsed_lines
JOIN landed_batches USING (dt, batch_id)
WHERE missing_files = 0
