WITH raw_t AS (SELECT DISTINCT * FROM tickets),
  strip_t AS (SELECT *, regexp_replace(opened_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS o_s, regexp_replace(created_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c_s FROM raw_t),
  typed_t AS (
    SELECT row_id, number, CASE
      WHEN regexp_full_match(o_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(o_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(o_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(o_s, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(o_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%m/%d/%Y %H:%M:%S')
    END AS opened_at, CASE
      WHEN regexp_full_match(c_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(c_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(c_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(c_s, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(c_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%m/%d/%Y %H:%M:%S')
    END AS created_at,
      priority, description, description_clean, assignment_group, assigned_to, service,
      CAST(extracted_at AS TIMESTAMP) AS extracted_at, o_s, opened_at AS opened_at_raw
    FROM strip_t),
  t AS (SELECT row_id, number, opened_at, created_at, priority, description, description_clean,
               assignment_group, assigned_to, service, extracted_at
        FROM typed_t WHERE opened_at IS NOT NULL),
  ps AS (SELECT CASE WHEN priority = 'P1' AND NOT coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false) THEN 'P1' WHEN priority = 'P2' THEN 'P2' END AS priority, opened_at
        FROM t WHERE (priority = 'P1' AND NOT coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false)) OR priority = 'P2'),
  aw_sp AS (SELECT priority, (CAST(opened_at AS DATE) + CAST(7 - isodow(opened_at) AS INTEGER)) AS period, count(*) AS n FROM ps GROUP BY ALL),
  aw_span AS (SELECT priority, min(period) AS first_p, max(period) AS last_p FROM aw_sp GROUP BY ALL),
  aw_cal AS (SELECT priority, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 7 DAY)) AS DATE) AS p FROM aw_span),
  aw AS (SELECT c.priority, c.p AS period, CAST(datediff('day', c.first_p, c.p) / 7 AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM aw_cal c LEFT JOIN aw_sp s ON c.priority IS NOT DISTINCT FROM s.priority AND c.p = s.period),
  am_sp AS (SELECT priority, CAST(date_trunc('month', opened_at) AS DATE) AS period, count(*) AS n FROM ps GROUP BY ALL),
  am_span AS (SELECT priority, min(period) AS first_p, max(period) AS last_p FROM am_sp GROUP BY ALL),
  am_cal AS (SELECT priority, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 1 MONTH)) AS DATE) AS p FROM am_span),
  am AS (SELECT c.priority, c.p AS period, CAST(datediff('month', c.first_p, c.p) AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM am_cal c LEFT JOIN am_sp s ON c.priority IS NOT DISTINCT FROM s.priority AND c.p = s.period),
  dec AS (SELECT priority, count(*) >= 104 AS weekly FROM aw GROUP BY ALL),
  ad AS (SELECT aw.priority, 'week' AS grain, 52 AS period, aw.period AS period_end, aw.idx, aw.y
         FROM aw JOIN dec ON aw.priority IS NOT DISTINCT FROM dec.priority WHERE dec.weekly
         UNION ALL
         SELECT am.priority, 'month', 4, last_day(am.period), am.idx, am.y
         FROM am JOIN dec ON am.priority IS NOT DISTINCT FROM dec.priority WHERE NOT dec.weekly),
  ca_f AS (SELECT priority, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM ad GROUP BY priority),
  ca AS (SELECT s.*, s.y AS y_raw, least(greatest(s.y, f.lo), f.hi) AS yc FROM ad s JOIN ca_f f ON s.priority IS NOT DISTINCT FROM f.priority),
  sw AS (SELECT priority, grain, period, period_end, idx, y_raw, yc AS y FROM ca WHERE grain = 'week'),
  sm AS (SELECT priority, grain, period, period_end, idx, y_raw, yc AS y FROM ca WHERE grain = 'month'),
  dw_n AS (SELECT *, count(*) OVER (PARTITION BY priority) AS n_pts FROM sw),
  dw_tr AS (SELECT *, CASE WHEN lag(y, 26) OVER w IS NOT NULL AND lead(y, 26) OVER w IS NOT NULL
        THEN (sum(y) OVER (w ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) - (lag(y, 26) OVER w + lead(y, 26) OVER w) / 2.0) / 52 END AS trend
      FROM dw_n WHERE n_pts >= 104 WINDOW w AS (PARTITION BY priority ORDER BY idx)),
  dw_ph AS (SELECT priority, idx % 52 AS ph, avg(y - trend) AS phase FROM dw_tr GROUP BY ALL),
  dw_pm AS (SELECT priority, avg(phase) AS mean_phase FROM dw_ph GROUP BY priority),
  dw AS (SELECT d.*, p.phase - pm.mean_phase AS seasonal, d.y - d.trend - (p.phase - pm.mean_phase) AS resid
      FROM dw_tr d JOIN dw_ph p ON d.priority IS NOT DISTINCT FROM p.priority AND d.idx % 52 = p.ph
      JOIN dw_pm pm ON d.priority IS NOT DISTINCT FROM pm.priority),
  dm_n AS (SELECT *, count(*) OVER (PARTITION BY priority) AS n_pts FROM sm),
  dm_tr AS (SELECT *, CASE WHEN lag(y, 2) OVER w IS NOT NULL AND lead(y, 2) OVER w IS NOT NULL
        THEN (sum(y) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) - (lag(y, 2) OVER w + lead(y, 2) OVER w) / 2.0) / 4 END AS trend
      FROM dm_n WHERE n_pts >= 8 WINDOW w AS (PARTITION BY priority ORDER BY idx)),
  dm_ph AS (SELECT priority, idx % 4 AS ph, avg(y - trend) AS phase FROM dm_tr GROUP BY ALL),
  dm_pm AS (SELECT priority, avg(phase) AS mean_phase FROM dm_ph GROUP BY priority),
  dm AS (SELECT d.*, p.phase - pm.mean_phase AS seasonal, d.y - d.trend - (p.phase - pm.mean_phase) AS resid
      FROM dm_tr d JOIN dm_ph p ON d.priority IS NOT DISTINCT FROM p.priority AND d.idx % 4 = p.ph
      JOIN dm_pm pm ON d.priority IS NOT DISTINCT FROM pm.priority)
SELECT priority, grain, CAST(period AS INTEGER) AS period, period_end, idx, y_raw, y, trend, seasonal, resid FROM dw
UNION ALL SELECT priority, grain, CAST(period AS INTEGER), period_end, idx, y_raw, y, trend, seasonal, resid FROM dm
