WITH texts (column_name, id, value) AS (
    SELECT 'trailers.empty_weight', id, empty_weight FROM registry WHERE kind = 'trailers'
    UNION ALL SELECT 'people.phone', id, phone FROM registry WHERE kind = 'people'
    UNION ALL SELECT 'loadgenerators.mobile', id, mobile FROM registry WHERE kind = 'loadgenerators'
    UNION ALL SELECT 'requests.phone_receives', id, phone_receives FROM requests
    UNION ALL SELECT 'requests.ingresoid_remesa', id, ingresoid_remesa FROM requests
    UNION ALL SELECT 'requests.ingresoid_manifest', id, ingresoid_manifest FROM requests
),
judged AS (
    SELECT
        *,
        regexp_full_match(value, ' *') AS blank,
        regexp_full_match(value, ' *[+-]?[0-9]{1,18} *')
            OR column_name = 'trailers.empty_weight'
            AND regexp_full_match(value, ' *[+-]?[0-9]{1,18}[.][0-9]{1,6} *') AS fits
    FROM texts
)
SELECT
    column_name,
    count(id) AS total_rows,
    count(id) FILTER (value IS NULL) AS null_values,
    count(id) FILTER (blank) AS blank_values,
    count(id) FILTER (fits) AS fitting_values,
    count(id) FILTER (NOT blank AND NOT fits) AS unfit_values,
    min(value) FILTER (NOT blank AND NOT fits) AS first_unfit
FROM (
    SELECT unnest([
        'trailers.empty_weight', 'people.phone', 'loadgenerators.mobile',
        'requests.phone_receives', 'requests.ingresoid_remesa', 'requests.ingresoid_manifest'
    ]) AS column_name
)
LEFT JOIN judged USING (column_name)
GROUP BY column_name
