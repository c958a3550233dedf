-- How many reject-log rows list each code.
SELECT code, count(*) AS reject_rows FROM (
  SELECT DISTINCT rid, code FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(dq_reason, ';')) AS code FROM position_rejects WHERE dq_reason IS NOT NULL))
WHERE code <> '' GROUP BY code
