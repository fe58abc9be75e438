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
  hp AS (SELECT * FROM t WHERE priority = 'P1' AND NOT coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false)),
  mc AS (SELECT CAST(date_trunc('month', opened_at) AS DATE) AS m, count(*) AS n FROM hp GROUP BY ALL),
  moy AS (SELECT CAST(month(m) AS INTEGER) AS month_num, CAST(round_even(sum(n) / count(*), 0) AS BIGINT) AS mean_n FROM mc GROUP BY ALL),
  hpk AS (SELECT 'x' AS k, * FROM hp),
  aw_sp AS (SELECT k, (CAST(opened_at AS DATE) + CAST(7 - isodow(opened_at) AS INTEGER)) AS period, count(*) AS n FROM hpk GROUP BY ALL),
  aw_span AS (SELECT k, min(period) AS first_p, max(period) AS last_p FROM aw_sp GROUP BY ALL),
  aw_cal AS (SELECT k, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 7 DAY)) AS DATE) AS p FROM aw_span),
  aw AS (SELECT c.k, c.p AS period, CAST(datediff('day', c.first_p, c.p) / 7 AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM aw_cal c LEFT JOIN aw_sp s ON c.k IS NOT DISTINCT FROM s.k AND c.p = s.period),
  am_sp AS (SELECT k, CAST(date_trunc('month', opened_at) AS DATE) AS period, count(*) AS n FROM hpk GROUP BY ALL),
  am_span AS (SELECT k, min(period) AS first_p, max(period) AS last_p FROM am_sp GROUP BY ALL),
  am_cal AS (SELECT k, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 1 MONTH)) AS DATE) AS p FROM am_span),
  am AS (SELECT c.k, c.p AS period, CAST(datediff('month', c.first_p, c.p) AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM am_cal c LEFT JOIN am_sp s ON c.k IS NOT DISTINCT FROM s.k AND c.p = s.period),
  dec AS (SELECT k, count(*) >= 104 AS weekly FROM aw GROUP BY ALL),
  ad AS (SELECT aw.k, 'week' AS grain, 52 AS period, aw.period AS period_end, aw.idx, aw.y
         FROM aw JOIN dec ON aw.k IS NOT DISTINCT FROM dec.k WHERE dec.weekly
         UNION ALL
         SELECT am.k, 'month', 4, last_day(am.period), am.idx, am.y
         FROM am JOIN dec ON am.k IS NOT DISTINCT FROM dec.k WHERE NOT dec.weekly),
  fe AS (SELECT k, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM ad GROUP BY k),
  cl AS (SELECT ad.*, least(greatest(ad.y, fe.lo), fe.hi) AS yc FROM ad JOIN fe ON ad.k = fe.k),
  lst AS (SELECT CAST(date_trunc('month', max(period_end)) AS DATE) AS last_m, CAST(floor(quantile_cont(yc, 0.5)) AS BIGINT) AS fallback FROM cl HAVING count(*) > 0),
  st AS (SELECT unnest(generate_series(1, 6)) AS step, last_m, fallback FROM lst),
  hz AS (SELECT CAST(step AS INTEGER) AS step, CAST(last_m + to_months(CAST(step AS INTEGER)) AS DATE) AS fm, fallback FROM st)
SELECT step, strftime(fm, '%Y-%m') AS month_year, coalesce(moy.mean_n, fallback) AS forecast
FROM hz LEFT JOIN moy ON moy.month_num = month(fm)
