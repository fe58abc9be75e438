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
  u AS (SELECT *, CASE
      WHEN description_clean LIKE '%COMPROMISED%' OR description_clean LIKE '%HACKED%' OR description_clean LIKE '%SECURITY BREACH%' THEN 'Security / Compromised Accounts'
      WHEN description_clean LIKE '%PHISHING%' OR description_clean LIKE '%MALWARE%' OR description_clean LIKE '%DEFENDER%' OR description_clean LIKE '%THREAT%' OR description_clean LIKE '%SPAM%' THEN 'Security Alerts / Phishing'
      WHEN description_clean LIKE '%NETWORK%' OR description_clean LIKE '%WIFI%' OR description_clean LIKE '%WI-FI%' OR description_clean LIKE '%INTERNET%' OR description_clean LIKE '%LATENCY%' OR description_clean LIKE '%ETHERNET%' THEN 'Network Issues'
      WHEN description_clean LIKE '%OUTAGE%' OR description_clean LIKE '%DOWN%' OR description_clean LIKE '%NOT WORKING%' THEN 'System Outages'
      WHEN description_clean LIKE '%LOGIN%' OR description_clean LIKE '%SIGN IN%' OR description_clean LIKE '%AUTH%' OR description_clean LIKE '%PASSWORD%' OR description_clean LIKE '%ACCESS%' OR description_clean LIKE '%LOCKED%' THEN 'Login / Access Issues'
      WHEN description_clean LIKE '%EMAIL%' OR description_clean LIKE '%OUTLOOK%' OR description_clean LIKE '%MAILBOX%' THEN 'Email Issues'
      WHEN description_clean LIKE '%PHONE%' OR description_clean LIKE '%CALL%' OR description_clean LIKE '%VOICEMAIL%' THEN 'Phone / Communication Issues'
      WHEN description_clean LIKE '%PRINT%' OR description_clean LIKE '%PHAROS%' THEN 'Printing Issues'
      WHEN description_clean LIKE '%VPN%' THEN 'VPN Issues'
      WHEN description_clean LIKE '%SOFTWARE%' OR description_clean LIKE '%APPLICATION%' OR description_clean LIKE '%APP ERROR%' OR description_clean LIKE '%MYMAV%' OR description_clean LIKE '%CANVAS%' OR description_clean LIKE '%SITECORE%' OR description_clean LIKE '%UTSHARE%' THEN 'Application Issues'
      WHEN description_clean LIKE '%HARDWARE%' OR description_clean LIKE '%LAPTOP%' OR description_clean LIKE '%DEVICE%' OR description_clean LIKE '%COMPUTER%' OR description_clean LIKE '%MONITOR%' OR description_clean LIKE '%PROJECTOR%' THEN 'Hardware Issues'
      ELSE 'Other / Uncategorized' END AS issue_group FROM lf
        WHERE NOT located AND priority IN ('P1', 'P2') AND NOT (description_clean LIKE '%PAGERDUTY%' OR description_clean LIKE '%LOGIC APP%' OR description_clean LIKE '%FAILED LOGIC APP%' OR description_clean LIKE '%FAILED LOGIC%' OR description_clean LIKE '%LOGIC FAILURE%'))
SELECT issue_group, count(*) FILTER (WHERE priority = 'P1') AS p1, count(*) FILTER (WHERE priority = 'P2') AS p2,
  count(*) AS total FROM u GROUP BY ALL
