-- Uploads and downloads per bucket and day.
-- uses: ingest_log_lines
SELECT
    bucket,
    if(event = 'File uploaded to S3', 'upload', 'download') AS operation,
    timezone('UTC', logged_at)::DATE AS log_day,
    count(*) AS n_transfers,
    count(DISTINCT object_key) AS n_objects,
    TRY_CAST(sum(file_size) AS BIGINT) AS total_bytes,
    max(file_size) AS max_bytes
FROM ingest_log_lines
WHERE event IN ('File uploaded to S3', 'File downloaded from S3')
GROUP BY ALL
