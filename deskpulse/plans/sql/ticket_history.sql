WITH v AS (SELECT number, CAST(extracted_at AS TIMESTAMP) AS exported, priority, assignment_group, assigned_to,
                  row_number() OVER (PARTITION BY number, extracted_at ORDER BY row_id DESC) AS rn
           FROM (SELECT DISTINCT * FROM tickets) WHERE number IS NOT NULL),
  c AS (SELECT *, row_number() OVER w = 1
               OR priority IS DISTINCT FROM lag(priority) OVER w
               OR assignment_group IS DISTINCT FROM lag(assignment_group) OVER w
               OR assigned_to IS DISTINCT FROM lag(assigned_to) OVER w AS fresh
        FROM v WHERE rn = 1 WINDOW w AS (PARTITION BY number ORDER BY exported))
SELECT number, row_number() OVER w AS state_no, exported AS valid_from, lead(exported) OVER w AS valid_to,
       priority, assignment_group, assigned_to
FROM c WHERE fresh WINDOW w AS (PARTITION BY number ORDER BY exported)
