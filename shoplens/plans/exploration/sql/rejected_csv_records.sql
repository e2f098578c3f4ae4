-- uses: accepted_records
SELECT record_id, file_name,
       CASE WHEN record_text IS NULL THEN 'null record'
            WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN 'wrong number of fields'
            WHEN regexp_full_match(record_text, '(("([^"]|"")*"|[^",][^,]*|),)*"([^"]|"")*') THEN 'unclosed quote'
            ELSE 'text after a closing quote' END AS reason,
       record_text
FROM csv_records ANTI JOIN accepted_records USING (record_id)
WHERE NOT regexp_matches(coalesce(record_text, ''), '^("product_id"|product_id)(,|$)')
