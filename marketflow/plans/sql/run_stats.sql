-- All, successful and failed runs; other statuses count in the total only.
SELECT count(*) AS total_runs,
       count(*) FILTER (WHERE upper(trim(status)) = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed_runs
FROM etl_runs
