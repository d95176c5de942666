-- The exact columns beside the predicted repair cost.
SELECT maintenance_id, job_cost,
    (SELECT coalesce(avg(job_cost), 0) FROM maintenance WHERE date_start < '2024-10-01') AS baseline_cost
FROM maintenance WHERE date_start >= '2024-10-01'
