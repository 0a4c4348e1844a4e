-- The input's search or feed records with their Pacific times as text and their archive key.
SELECT *,
       strftime(timezone('US/Pacific', to_timestamp(created)), '%m-%d-%Y %H:%M:%S') AS created_text,
       strftime(timezone('US/Pacific', to_timestamp(updated)), '%m-%d-%Y %H:%M:%S') AS updated_text,
       'contracts/' || owner || '/' || strftime(timezone('US/Pacific', to_timestamp(updated)), '%m-%d-%YT%H-%M-%S')
           || '/' || clean_name || '.pdf' AS s3_id
FROM {{with_clean_name:{{input}}}}
