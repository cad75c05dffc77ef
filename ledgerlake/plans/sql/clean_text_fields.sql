SELECT record_id, company_name, insider_name, title
FROM {{cleaned_raw_cells}}
