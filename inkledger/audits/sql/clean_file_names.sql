SELECT DISTINCT document_name, clean_name FROM {{with_clean_name:document_feed}} WHERE document_name IS NOT NULL
