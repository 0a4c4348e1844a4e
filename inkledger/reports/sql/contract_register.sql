SELECT d.id, document_name, updated AS signed_at, coalesce(strftime(updated, '%Y-%m'), 'unknown') AS signed_month,
       d.s3_id, size_bytes, owner_id, full_name AS owner_name, email AS owner_email, status AS owner_status,
       subscription_type
FROM stored_documents d
LEFT JOIN stored_users u ON u.id = d.owner_id
LEFT JOIN archive_objects a ON a.s3_id = d.s3_id
