SELECT device_id, count(*) AS records, count(*) FILTER (lag IS NULL) AS undated,
    count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag = 0) AS same_day,
    count(*) FILTER (lag BETWEEN 1 AND 7) AS within_week, count(*) FILTER (lag > 7) AS later,
    (list(lag ORDER BY lag) FILTER (lag >= 0))[(same_day + within_week + later + 1) // 2]
        AS median_lag_days,
    max(lag) FILTER (lag >= 0) AS max_lag_days
FROM (SELECT device_id, (processed_day - study_day)::INTEGER AS lag FROM {{records}})
GROUP BY device_id
