SELECT
    id, timestamp AS written,
    CASE WHEN regexp_full_match(
        trim(written, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
    ) AND trim(written, ' ') >= '0001' THEN TRY_CAST(trim(written, ' ') AS TIMESTAMP) END AS timestamp
FROM samples_text
