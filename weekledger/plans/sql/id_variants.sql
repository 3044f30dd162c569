WITH ids AS {{canonical_ids}}
SELECT variant.*, coalesce(form.raw_rows, 0) AS canonical_rows
FROM ids variant
LEFT JOIN ids form ON form.column_name = variant.column_name
                  AND form.raw_value = variant.canonical_value
WHERE variant.raw_value <> variant.canonical_value
