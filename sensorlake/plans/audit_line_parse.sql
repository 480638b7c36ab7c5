WITH l AS (
  SELECT log_file, line_no,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS l
  FROM audit_lines),
p AS (SELECT *, strpos(l, ' | ') AS p1 FROM l),
q AS (SELECT *, CASE WHEN p1 > 0 THEN substr(l, p1 + 3) END AS rest FROM p),
r AS (SELECT *, strpos(rest, ' | ') AS p2 FROM q),
s AS (
  SELECT log_file, line_no,
         CASE WHEN p1 = 0 THEN l ELSE left(l, p1 - 1) END AS timestamp,
         CASE WHEN p1 = 0 THEN NULL WHEN p2 = 0 THEN rest ELSE left(rest, p2 - 1) END AS topic,
         CASE WHEN p1 = 0 OR p2 = 0 THEN NULL ELSE substr(rest, p2 + 3) END AS value
  FROM r)
SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
               THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS arrival_ts
FROM s
