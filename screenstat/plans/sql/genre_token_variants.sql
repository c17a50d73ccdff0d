WITH lines AS (
  SELECT row_number() OVER () AS line, nullif(nullif(genres, '\N'), '') AS g FROM title_basics
),
pieces AS (
  SELECT line, unnest(string_split(g, ',')) AS raw FROM lines WHERE g IS NOT NULL
),
normal AS (
  SELECT line, raw, lower(regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS normal_form
  FROM pieces
)
SELECT normal_form, list_sort(list(DISTINCT raw)) AS variants, count(DISTINCT line)::BIGINT AS lines
FROM normal
WHERE normal_form <> ''
GROUP BY normal_form
HAVING count(DISTINCT raw) > 1
