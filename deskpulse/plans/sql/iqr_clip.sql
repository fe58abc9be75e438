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
  ws_sp AS (SELECT priority, (CAST(opened_at AS DATE) + CAST(7 - isodow(opened_at) AS INTEGER)) AS period, count(*) AS n FROM t GROUP BY ALL),
  ws_span AS (SELECT priority, min(period) AS first_p, max(period) AS last_p FROM ws_sp GROUP BY ALL),
  ws_cal AS (SELECT priority, first_p, CAST(unnest(generate_series(first_p, last_p, INTERVAL 7 DAY)) AS DATE) AS p FROM ws_span),
  ws AS (SELECT c.priority, c.p AS period, CAST(datediff('day', c.first_p, c.p) / 7 AS INTEGER) AS idx,
               CAST(coalesce(s.n, 0) AS DOUBLE) AS y
             FROM ws_cal c LEFT JOIN ws_sp s ON c.priority IS NOT DISTINCT FROM s.priority AND c.p = s.period),
  fe AS (SELECT priority, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3,
      quantile_cont(y, 0.25) - 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS lo,
      quantile_cont(y, 0.75) + 1.5 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) AS hi
    FROM ws GROUP BY priority)
SELECT ws.priority, ws.period AS week_end, ws.idx, ws.y,
  CASE WHEN ws.y IS NULL THEN fe.median ELSE least(greatest(ws.y, fe.lo), fe.hi) END AS y_clipped
FROM ws JOIN fe ON ws.priority IS NOT DISTINCT FROM fe.priority
