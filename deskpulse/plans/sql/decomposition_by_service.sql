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
  ts AS (SELECT * FROM t WHERE service IS NOT NULL),
  ms_sp AS (SELECT service, CAST(date_trunc('month', opened_at) AS DATE) AS period, count(*) AS n FROM ts GROUP BY ALL),
  ms_span AS (SELECT service, min(period) AS first_p, max(period) AS last_p FROM ms_sp GROUP BY ALL),
  ms_cal AS (SELECT service, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 1 MONTH)) AS DATE) AS p FROM ms_span),
  ms AS (SELECT c.service, c.p AS period, CAST(datediff('month', c.first_p, c.p) AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM ms_cal c LEFT JOIN ms_sp s ON c.service IS NOT DISTINCT FROM s.service AND c.p = s.period),
  cm_f AS (SELECT service, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM ms GROUP BY service),
  cm AS (SELECT s.*, s.y AS y_raw, least(greatest(s.y, f.lo), f.hi) AS yc FROM ms s JOIN cm_f f ON s.service IS NOT DISTINCT FROM f.service),
  s1 AS (SELECT service, last_day(period) AS period_end, idx, yc AS y FROM cm),
  d1_n AS (SELECT *, count(*) OVER (PARTITION BY service) AS n_pts FROM s1),
  d1_tr AS (SELECT *, CASE WHEN lag(y, 2) OVER w IS NOT NULL AND lead(y, 2) OVER w IS NOT NULL
        THEN (sum(y) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) - (lag(y, 2) OVER w + lead(y, 2) OVER w) / 2.0) / 4 END AS trend
      FROM d1_n WHERE n_pts >= 8 WINDOW w AS (PARTITION BY service ORDER BY idx)),
  d1_ph AS (SELECT service, idx % 4 AS ph, avg(y - trend) AS phase FROM d1_tr GROUP BY ALL),
  d1_pm AS (SELECT service, avg(phase) AS mean_phase FROM d1_ph GROUP BY service),
  d1 AS (SELECT d.*, p.phase - pm.mean_phase AS seasonal, d.y - d.trend - (p.phase - pm.mean_phase) AS resid
      FROM d1_tr d JOIN d1_ph p ON d.service IS NOT DISTINCT FROM p.service AND d.idx % 4 = p.ph
      JOIN d1_pm pm ON d.service IS NOT DISTINCT FROM pm.service)
SELECT service, period_end, idx, y, trend, seasonal, resid FROM d1
