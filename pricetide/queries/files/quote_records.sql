-- The records of the CSV files, each with its fields and its file's column names.
WITH lines AS (
    SELECT line_seq, file_name, line_seq = min(line_seq) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
    FROM quote_csv_lines
    WHERE ends_with(file_name, '.csv')
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
               if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
               FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
           ] END AS fields
    FROM lines
), bound AS (
    SELECT split.*, names, NOT is_header AND line <> '' AS is_record,
           (len(fields) = len(names)) IS NOT TRUE AS malformed,
           coalesce(fields[list_position(names, 'date')], '') AS date_text,
           coalesce(fields[list_position(names, 'price')], '0') AS price_text,
           coalesce(fields[list_position(names, 'sales')], '0') AS sales_text
    FROM split JOIN (SELECT file_name, fields AS names FROM split WHERE is_header) USING (file_name)
)
SELECT *,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND date_text[:4] <> '0000'
            THEN try_cast(date_text AS DATE) END AS date,
       CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(sales_text, '[+-]?[0-9]+')
            THEN try_cast(sales_text AS BIGINT) END AS sales
FROM bound
