WITH raw_l AS (SELECT DISTINCT * FROM located_tickets),
  strip_l AS (SELECT *, regexp_replace(opened_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS o_s, regexp_replace(closed_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cl_s, regexp_replace(created_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c_s FROM raw_l),
  l AS (
    SELECT row_id, number, CASE
      WHEN regexp_full_match(o_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(o_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(o_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(o_s, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(o_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(o_s, '%m/%d/%Y %H:%M:%S')
    END AS opened_at, CASE
      WHEN regexp_full_match(cl_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(cl_s, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(cl_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(cl_s, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(cl_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(cl_s, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(cl_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(cl_s, '%m/%d/%Y %H:%M:%S')
    END AS closed_at, CASE
      WHEN regexp_full_match(c_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(c_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(c_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(c_s, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(c_s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(c_s, '%m/%d/%Y %H:%M:%S')
    END AS created_at,
      coalesce(upper(replace(regexp_replace(priority, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'ß', 'SS')), 'NAN') AS priority, description, coalesce(upper(replace(regexp_replace(description_clean, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'ß', 'SS')), 'NAN') AS description_clean,
      assignment_group, assigned_to, coalesce(upper(replace(regexp_replace(region, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'ß', 'SS')), 'NAN') AS region, duration_sec,
      duration_sec / 3600.0 AS hours, business_duration, is_outlier
    FROM strip_l),
  regions AS (SELECT DISTINCT coalesce(upper(replace(regexp_replace(region, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'ß', 'SS')), 'NAN') AS region FROM buildings),
  lf AS (SELECT l.*, l.region IN (SELECT region FROM regions) AS located FROM l),
  b AS (SELECT *, CASE
      WHEN description_clean LIKE '%M365 DEFENDER ALERT%' OR description_clean LIKE '%DEFENDER INCIDENT ALERT%' THEN 'M365 DEFENDER INCIDENT ALERT'
      WHEN description_clean LIKE '%PASSWORD RESET%' OR description_clean LIKE '%ACCOUNT LOCKED%' OR description_clean LIKE '%LOCKED OUT%' THEN 'PASSWORD / ACCESS ISSUE'
      WHEN description_clean LIKE '%VPN NOT WORKING%' THEN 'VPN ISSUE'
      WHEN description_clean LIKE '%OUTLOOK ISSUE%' THEN 'EMAIL ISSUE'
      ELSE description_clean END AS incident_group FROM l
        WHERE priority IN ('P1', 'P2') AND NOT (description_clean LIKE '%PAGERDUTY%' OR description_clean LIKE '%LOGIC APP%' OR description_clean LIKE '%FAILED LOGIC APP%' OR description_clean LIKE '%FAILED LOGIC%' OR description_clean LIKE '%LOGIC FAILURE%')),
  g AS (SELECT priority, incident_group, count(number) AS occurrences, min(opened_at) AS first_o, max(closed_at) AS last_c,
          arg_min(description, row_id) FILTER (WHERE description IS NOT NULL) AS descr
        FROM b GROUP BY ALL),
  top AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY priority ORDER BY occurrences DESC, incident_group COLLATE "C") AS INTEGER) AS rank FROM g) WHERE rank <= 10),
  asg AS (SELECT priority, incident_group, assigned_to, count(*) AS n FROM b WHERE assigned_to IS NOT NULL GROUP BY ALL),
  pa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY priority, incident_group ORDER BY n DESC, assigned_to COLLATE "C") AS r FROM asg) WHERE r = 1),
  ids AS (SELECT priority, incident_group, string_agg(coalesce(number, 'nan'), ', ' ORDER BY row_id) AS sample_ids
          FROM (SELECT *, row_number() OVER (PARTITION BY priority, incident_group ORDER BY row_id) AS r FROM b) WHERE r <= 3 GROUP BY ALL)
SELECT top.priority, rank, top.incident_group, occurrences,
  CASE WHEN coalesce(pa.assigned_to, '') IN ('nan', 'None', 'null') THEN '-' ELSE coalesce(pa.assigned_to, '') END AS primary_assignee,
  coalesce(strftime(first_o, '%m-%d-%Y %H:%M'), '-') AS first_opened,
  coalesce(strftime(last_c, '%m-%d-%Y %H:%M'), '-') AS latest_closed,
  coalesce(ids.sample_ids, '') AS sample_ids,
  CASE WHEN coalesce(descr, '') IN ('nan', 'None', 'null') THEN '-' ELSE coalesce(descr, '') END AS sample_description
FROM top LEFT JOIN pa USING (priority, incident_group) LEFT JOIN ids USING (priority, incident_group)
