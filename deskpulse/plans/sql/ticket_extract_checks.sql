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
  c AS (SELECT count(*) AS records FROM tickets),
  cs AS (SELECT row_id, regexp_replace(created_at, '^[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0B\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cr_s FROM raw_t),
  r AS (SELECT count(*) AS distinct_records,
          count(*) FILTER (WHERE tt.number IS NULL) AS null_numbers,
          count(*) FILTER (WHERE tt.o_s IS NULL OR tt.o_s = '') AS missing_opened,
          count(*) FILTER (WHERE NOT (tt.o_s IS NULL OR tt.o_s = '') AND tt.opened_at IS NULL) AS invalid_opened,
          count(*) FILTER (WHERE NOT (cs.cr_s IS NULL OR cs.cr_s = '') AND tt.created_at IS NULL) AS invalid_created,
          count(*) FILTER (WHERE tt.priority IS NULL OR tt.priority NOT IN ('P1', 'P2', 'P3', 'P4')) AS odd_priority
        FROM typed_t tt JOIN cs USING (row_id)),
  x AS (SELECT count(*) AS reexported_numbers FROM (SELECT number FROM raw_t WHERE number IS NOT NULL GROUP BY number HAVING count(*) >= 2))
SELECT records, distinct_records, records - distinct_records AS repeated_rows, null_numbers,
       reexported_numbers, missing_opened, invalid_opened, invalid_created, odd_priority
FROM c, r, x
