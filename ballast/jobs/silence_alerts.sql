-- Gaps between the loads of a listed benchmark that outlast its allowed lag, in weekdays.
WITH lags AS (
    SELECT benchmark_id, min(max_lag_days) AS lag FROM universe WHERE benchmark_id IS NOT NULL GROUP BY benchmark_id
), loads AS (
    SELECT DISTINCT benchmark_id, load_timestamp FROM benchmark_returns_fx
), gaps AS (
    SELECT benchmark_id, load_timestamp AS last_load,
           lead(load_timestamp) OVER (PARTITION BY benchmark_id ORDER BY load_timestamp) AS resumed_at
    FROM loads
), weekdays AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n
    FROM (SELECT unnest(generate_series(DATE '2000-01-03', DATE '2050-12-31', INTERVAL 1 DAY))::DATE AS day)
    WHERE isodow(day) <= 5
), dated AS (
    SELECT g.benchmark_id, g.last_load, due.day AS alert_date, g.resumed_at
    FROM gaps g JOIN lags USING (benchmark_id)
    ASOF JOIN weekdays w ON g.last_load::DATE >= w.day
    JOIN weekdays due ON due.n = w.n + lag + 1
)
SELECT benchmark_id, last_load, alert_date, resumed_at
FROM dated
WHERE coalesce(resumed_at, (SELECT max(load_timestamp) FROM benchmark_returns_fx))::DATE >= alert_date
