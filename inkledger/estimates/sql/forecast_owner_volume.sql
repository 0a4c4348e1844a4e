-- The regression with weekday levels is the regression of the deviations from each weekday's means.
WITH signings AS (
    SELECT owner_id, CAST(updated AS DATE) - DATE '2024-07-01' AS t
    FROM stored_documents WHERE owner_id IS NOT NULL AND t BETWEEN 0 AND 83
),
days AS (
    SELECT o.owner_id, d.t, count(s.t) AS y,
           avg(count(s.t)) OVER weekday AS mean_y, avg(d.t) OVER weekday AS mean_t
    FROM (SELECT DISTINCT owner_id FROM signings) o CROSS JOIN range(84) AS d (t)
    LEFT JOIN signings s ON s.owner_id = o.owner_id AND s.t = d.t
    GROUP BY o.owner_id, d.t
    WINDOW weekday AS (PARTITION BY o.owner_id, d.t % 7)
),
fits AS (
    SELECT owner_id, CAST(sum(y) AS BIGINT) AS training_documents, regr_slope(y - mean_y, t - mean_t) AS trend
    FROM days GROUP BY owner_id
)
SELECT owner_id, DATE '2024-09-23' + CAST(t AS INTEGER) AS forecast_date, training_documents,
       CASE WHEN fitted < 0.000001 THEN 0 ELSE fitted END AS forecast
FROM (SELECT *, mean_y + trend * (t + 84 - mean_t) AS fitted FROM days JOIN fits USING (owner_id) WHERE t < 7)
