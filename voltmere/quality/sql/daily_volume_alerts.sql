WITH plausible AS (FROM samples WHERE year BETWEEN 2000 AND 2030),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM plausible
),
daily AS (SELECT date, count(id) AS records FROM calendar LEFT JOIN plausible USING (date) GROUP BY 1)
SELECT
    this.date, this.records, median(earlier.records) AS usual_records,
    CASE
        WHEN this.records = 0 THEN 'missing'
        WHEN count(earlier.date) < 7 THEN 'unjudged'
        WHEN this.records * 1.5 < usual_records THEN 'low'
        WHEN this.records > usual_records * 1.5 THEN 'high'
        ELSE 'ok'
    END AS status
FROM daily this LEFT JOIN daily earlier ON earlier.date BETWEEN this.date - 14 AND this.date - 1
GROUP BY this.date, this.records
