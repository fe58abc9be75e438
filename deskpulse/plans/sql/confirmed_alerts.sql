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
  v AS (SELECT *, count(*) OVER (PARTITION BY number) AS versions,
               row_number() OVER (PARTITION BY number ORDER BY extracted_at DESC, row_id DESC) AS rn
        FROM typed_t WHERE number IS NOT NULL),
  s AS (SELECT service, opened_at, coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false) AS automated
        FROM v WHERE rn = 1 AND opened_at IS NOT NULL AND service IS NOT NULL),
  a AS (SELECT service, opened_at, row_number() OVER () AS id FROM s WHERE automated),
  f AS (SELECT a.service, a.id, min(epoch(r.opened_at) - epoch(a.opened_at)) / 60 AS lead
        FROM a LEFT JOIN (SELECT * FROM s WHERE NOT automated) r
          ON r.service = a.service AND r.opened_at BETWEEN a.opened_at AND a.opened_at + INTERVAL 60 MINUTE
        GROUP BY a.service, a.id)
SELECT service, count(*) AS alerts, count(lead) AS confirmed, 100.0 * count(lead) / count(*) AS confirmed_pct,
       avg(lead) AS lead_minutes
FROM f GROUP BY service
