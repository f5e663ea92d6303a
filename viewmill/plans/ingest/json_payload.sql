SELECT run_id,
       to_json(struct_pack(execution_date, start_time, status, media_processed, records_ingested, errors,
                           end_time))::VARCHAR AS body
FROM run_ledger
