SELECT write_id, media_id, (max(ingestion_timestamp) OVER () || 'Z')::TIMESTAMPTZ AS load_timestamp, execution_date
FROM raw_envelopes
