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
  p1 AS (SELECT 'human_p1' AS series, * FROM t WHERE priority = 'P1' AND NOT coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false)),
  p2 AS (SELECT 'p2' AS series, * FROM t WHERE priority = 'P2'),
  m1_sp AS (SELECT series, CAST(date_trunc('month', opened_at) AS DATE) AS period, count(*) AS n FROM p1 GROUP BY ALL),
  m1_span AS (SELECT series, min(period) AS first_p, max(period) AS last_p FROM m1_sp GROUP BY ALL),
  m1_cal AS (SELECT series, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 1 MONTH)) AS DATE) AS p FROM m1_span),
  m1 AS (SELECT c.series, c.p AS period, CAST(datediff('month', c.first_p, c.p) AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM m1_cal c LEFT JOIN m1_sp s ON c.series IS NOT DISTINCT FROM s.series AND c.p = s.period),
  w2_sp AS (SELECT series, (CAST(opened_at AS DATE) + CAST(7 - isodow(opened_at) AS INTEGER)) AS period, count(*) AS n FROM p2 GROUP BY ALL),
  w2_span AS (SELECT series, min(period) AS first_p, max(period) AS last_p FROM w2_sp GROUP BY ALL),
  w2_cal AS (SELECT series, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 7 DAY)) AS DATE) AS p FROM w2_span),
  w2 AS (SELECT c.series, c.p AS period, CAST(datediff('day', c.first_p, c.p) / 7 AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM w2_cal c LEFT JOIN w2_sp s ON c.series IS NOT DISTINCT FROM s.series AND c.p = s.period),
  c1_f AS (SELECT series, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM m1 GROUP BY series),
  c1 AS (SELECT s.*, s.y AS y_raw, least(greatest(s.y, f.lo), f.hi) AS yc FROM m1 s JOIN c1_f f ON s.series IS NOT DISTINCT FROM f.series),
  c2_f AS (SELECT series, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM w2 GROUP BY series),
  c2 AS (SELECT s.*, s.y AS y_raw, least(greatest(s.y, f.lo), f.hi) AS yc FROM w2 s JOIN c2_f f ON s.series IS NOT DISTINCT FROM f.series),
  s1 AS (SELECT series, last_day(period) AS period_end, idx, yc AS y FROM c1),
  s2 AS (SELECT series, period AS period_end, idx, yc AS y FROM c2),
  d1_n AS (SELECT *, count(*) OVER (PARTITION BY series) AS n_pts FROM s1),
  d1_tr AS (SELECT *, CASE WHEN lag(y, 2) OVER w IS NOT NULL AND lead(y, 2) OVER w IS NOT NULL
        THEN (sum(y) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) - (lag(y, 2) OVER w + lead(y, 2) OVER w) / 2.0) / 4 END AS trend
      FROM d1_n WHERE n_pts >= 8 WINDOW w AS (PARTITION BY series ORDER BY idx)),
  d1_ph AS (SELECT series, idx % 4 AS ph, avg(y - trend) AS phase FROM d1_tr GROUP BY ALL),
  d1_pm AS (SELECT series, avg(phase) AS mean_phase FROM d1_ph GROUP BY series),
  d1 AS (SELECT d.*, p.phase - pm.mean_phase AS seasonal, d.y - d.trend - (p.phase - pm.mean_phase) AS resid
      FROM d1_tr d JOIN d1_ph p ON d.series IS NOT DISTINCT FROM p.series AND d.idx % 4 = p.ph
      JOIN d1_pm pm ON d.series IS NOT DISTINCT FROM pm.series),
  d2_n AS (SELECT *, count(*) OVER (PARTITION BY series) AS n_pts FROM s2),
  d2_tr AS (SELECT *, CASE WHEN lag(y, 26) OVER w IS NOT NULL AND lead(y, 26) OVER w IS NOT NULL
        THEN (sum(y) OVER (w ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) - (lag(y, 26) OVER w + lead(y, 26) OVER w) / 2.0) / 52 END AS trend
      FROM d2_n WHERE n_pts >= 104 WINDOW w AS (PARTITION BY series ORDER BY idx)),
  d2_ph AS (SELECT series, idx % 52 AS ph, avg(y - trend) AS phase FROM d2_tr GROUP BY ALL),
  d2_pm AS (SELECT series, avg(phase) AS mean_phase FROM d2_ph GROUP BY series),
  d2 AS (SELECT d.*, p.phase - pm.mean_phase AS seasonal, d.y - d.trend - (p.phase - pm.mean_phase) AS resid
      FROM d2_tr d JOIN d2_ph p ON d.series IS NOT DISTINCT FROM p.series AND d.idx % 52 = p.ph
      JOIN d2_pm pm ON d.series IS NOT DISTINCT FROM pm.series)
SELECT series, period_end, idx, y, trend, seasonal, resid FROM d1
UNION ALL SELECT series, period_end, idx, y, trend, seasonal, resid FROM d2
