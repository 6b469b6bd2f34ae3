-- Ledger rows whose text batch_bdate is in ['2024-03-01', '2024-03-04'), that column as a date.
SELECT schema_name, table_name, CAST(batch_bdate AS DATE) AS batch_bdate, batch_ts, start_date, end_date,
       status, data_layer
FROM load_ledger WHERE batch_bdate >= '2024-03-01' AND batch_bdate < '2024-03-04'
