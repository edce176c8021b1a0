-- The records of the CSV exports, split into fields and judged good or bad.
export_columns AS (
    SELECT table_name, place, kind, field = 'id' AS is_required FROM source_columns
    UNION ALL
    SELECT table_name, max(place) + unnest([1, 2, 3]), unnest(['time', 'text', 'text']), true
    FROM source_columns
    GROUP BY table_name
),
export_fields AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS is_closed,
        [
            nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM csv_lines
    WHERE line_no <> 1 AND line_text <> ''
),
export_records AS (
    SELECT file_name, table_name, line_no, fields,
        is_closed AND count(*) = len(fields) AND bool_and(CASE
            WHEN fields[place] IS NULL THEN NOT is_required
            WHEN kind = 'integer'
                THEN regexp_full_match(fields[place], '[0-9]+') AND try_cast(fields[place] AS BIGINT) IS NOT NULL
            WHEN kind = 'amount' THEN regexp_full_match(fields[place], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            WHEN kind = 'date' THEN fields[place] IS NOT DISTINCT FROM try_cast(fields[place] AS DATE)::VARCHAR
            WHEN kind = 'time' THEN fields[place] IS NOT DISTINCT FROM try_cast(fields[place] AS TIMESTAMP_S)::VARCHAR
            ELSE true
        END) AS is_good
    FROM export_fields JOIN export_columns USING (table_name)
    GROUP BY file_name, table_name, line_no, fields, is_closed
)
