-- The missing and the unexpected columns of each delivered CSV file.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM landing_lines
    WHERE file_name LIKE '%.csv' AND NOT contains(lower(file_name), 'sample_submission')
),
headers AS (
    SELECT folder, file_name, line AS header, fields AS names
    FROM split
    WHERE line_no = 1 AND line <> ''
),
exports (keyword, needed) AS (
    VALUES
        ('transactions',
         ['t_dat', 'customer_id', 'article_id', 'price', 'sales_channel_id']),
        ('customers',
         ['customer_id', 'age', 'club_member_status', 'fashion_news_frequency',
          'postal_code']),
        ('articles',
         ['article_id', 'product_type_name', 'product_group_name',
          'colour_group_name', 'department_name', 'index_name'])
),
files AS (
    SELECT folder, file_name, coalesce(names, []) AS names,
           count(*) FILTER (line <> '' AND line IS DISTINCT FROM header) AS n_records
    FROM split LEFT JOIN headers USING (folder, file_name)
    GROUP BY ALL
),
compared AS (
    SELECT *, [name FOR name IN needed IF name NOT IN names] AS missing,
           [name FOR name IN list_distinct(names) IF name NOT IN needed] AS extra
    FROM files JOIN exports ON contains(lower(file_name), keyword)
)
SELECT folder, file_name, keyword,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       len(missing) = 0 AS usable, n_records
FROM compared
