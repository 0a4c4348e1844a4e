SELECT * FROM {{merged_users:staged_users}}
