-- The coloured articles with main tone and plain department.
SELECT article_sk, article_id_nk, colour_group_name AS colour, department_name AS department,
       nullif(regexp_extract(upper(colour_group_name), '^[A-Z]+'), '') AS main_tone,
       regexp_replace(department_name, '[^[:alnum:][:space:]]', '', 'g') AS clean_department
FROM dim_article
WHERE colour IS NOT NULL
