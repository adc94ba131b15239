-- Recent mean and drop over the rolling buckets before 1998-06-17, unflagged series included.
SELECT mfr_name, part_number, COUNT(*)::INTEGER AS buckets,
       ROUND(AVG(clicks), 4)::DECIMAL(18,4) AS recent_mean,
       (ARG_MIN(clicks, bucket) - ARG_MAX(clicks, bucket))::BIGINT AS recent_drop,
       MIN(bucket) FILTER (WHERE clicks IS NOT NULL)::INTEGER AS first_bucket,
       MAX(bucket) FILTER (WHERE clicks IS NOT NULL)::INTEGER AS last_bucket
FROM {{rolling_bucket_clicks}} AS b GROUP BY ALL
