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
  prep AS (
    SELECT CASE WHEN coalesce(lower(description_clean), 'nan') LIKE '%nedderman hall%' THEN 'Nedderman Hall' WHEN coalesce(lower(description_clean), 'nan') LIKE '%wolf hall%' THEN 'Wolf Hall' WHEN coalesce(lower(description_clean), 'nan') LIKE '%life science%' THEN 'Life Science' WHEN coalesce(lower(description_clean), 'nan') LIKE '%university hall%' THEN 'University Hall' WHEN coalesce(lower(description_clean), 'nan') LIKE '%pickard hall%' THEN 'Pickard Hall' WHEN coalesce(lower(description_clean), 'nan') LIKE '%erb%' THEN 'ERB' WHEN coalesce(lower(description_clean), 'nan') LIKE '%coba%' THEN 'COBA' WHEN coalesce(lower(description_clean), 'nan') LIKE '%davis hall%' THEN 'Davis Hall' ELSE 'Campus Wide/Other' END AS building,
      CASE WHEN coalesce(lower(description_clean), 'nan') LIKE '%wifi%' OR coalesce(lower(description_clean), 'nan') LIKE '%network%' OR coalesce(lower(description_clean), 'nan') LIKE '%switch%' OR coalesce(lower(description_clean), 'nan') LIKE '%router%' OR coalesce(lower(description_clean), 'nan') LIKE '%connection%' OR coalesce(lower(description_clean), 'nan') LIKE '%internet%' THEN 'Network/Wi-Fi'
           WHEN coalesce(lower(description_clean), 'nan') LIKE '%azure%' OR coalesce(lower(description_clean), 'nan') LIKE '%server%' OR coalesce(lower(description_clean), 'nan') LIKE '%host%' OR coalesce(lower(description_clean), 'nan') LIKE '%vm%' OR coalesce(lower(description_clean), 'nan') LIKE '%database%' OR coalesce(lower(description_clean), 'nan') LIKE '%zabbix%' THEN 'Cloud/Server'
           WHEN coalesce(lower(description_clean), 'nan') LIKE '%login%' OR coalesce(lower(description_clean), 'nan') LIKE '%account%' OR coalesce(lower(description_clean), 'nan') LIKE '%access%' OR coalesce(lower(description_clean), 'nan') LIKE '%password%' OR coalesce(lower(description_clean), 'nan') LIKE '%compromised%' OR coalesce(lower(description_clean), 'nan') LIKE '%mfa%' THEN 'Security/Account'
           ELSE 'General Technical' END AS issue_type
    FROM t WHERE priority = 'P1' AND NOT coalesce(regexp_matches(description_clean, 'pagerduty|logic.?app|zabbix|monitoring|integration|automated|switch.*down|is down', 'i'), false))
SELECT building, count(*) FILTER (WHERE issue_type = 'Network/Wi-Fi') AS network_wifi,
  count(*) FILTER (WHERE issue_type = 'Cloud/Server') AS cloud_server,
  count(*) FILTER (WHERE issue_type = 'Security/Account') AS security_account,
  count(*) FILTER (WHERE issue_type = 'General Technical') AS general_technical
FROM prep WHERE building <> 'Campus Wide/Other' GROUP BY building
