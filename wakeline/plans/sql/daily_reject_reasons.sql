-- Reject-log rows per logging day and quality code.
SELECT day, code, count(*) AS reject_rows FROM (
  SELECT DISTINCT rid, day, code FROM (
    SELECT row_number() OVER () AS rid, elt_rejected_at::DATE AS day, unnest(string_split(dq_reason, ';')) AS code
    FROM position_rejects WHERE dq_reason IS NOT NULL))
WHERE code <> '' GROUP BY day, code
