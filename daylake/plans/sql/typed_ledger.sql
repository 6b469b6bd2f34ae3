-- Every ledger row as a typed outcome record.
SELECT schema_name, table_name, data_layer,
       CAST(strptime(batch_ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS batch_bdate,
       strptime(batch_ts, '%Y-%m-%d %H:%M:%S') AS batch_ts,
       CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
       CAST(status AS INTEGER) AS status
FROM load_ledger
