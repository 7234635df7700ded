-- uses: all_versions
WITH spread AS (
    SELECT report, day, program, version, count(DISTINCT store_code) AS stores
    FROM all_versions
    WHERE store_code <> ''
    GROUP BY ALL
), valued AS (
    SELECT *, CASE WHEN regexp_full_match(version, '[0-9]{1,9}(\.[0-9]{1,9})*') THEN list_resize(
        string_split(version, '.')::INT[], (SELECT max(length(version)) FROM spread), 0
    ) END AS value
    FROM spread
)
SELECT * EXCLUDE (value), CASE WHEN value IS NOT NULL THEN (
    SELECT count(DISTINCT n.value) FROM valued n
    WHERE n.report = v.report AND n.program = v.program AND n.day <= v.day AND n.value > v.value
) END AS newer_versions
FROM valued v
