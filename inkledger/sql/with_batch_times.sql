-- The input's batch rows with their times, null unless exactly a calendar time as MM-dd-yyyy HH:mm:ss.
SELECT *,
       CASE WHEN strftime(try_strptime(created, '%m-%d-%Y %H:%M:%S'), '%m-%d-%Y %H:%M:%S') = created
             AND regexp_full_match(created, '\d\d-\d\d-\d{4} .{8}') AND substr(created, 7, 4) <> '0000'
            THEN try_strptime(created, '%m-%d-%Y %H:%M:%S') END AS created_time,
       CASE WHEN strftime(try_strptime(updated, '%m-%d-%Y %H:%M:%S'), '%m-%d-%Y %H:%M:%S') = updated
             AND regexp_full_match(updated, '\d\d-\d\d-\d{4} .{8}') AND substr(updated, 7, 4) <> '0000'
            THEN try_strptime(updated, '%m-%d-%Y %H:%M:%S') END AS updated_time
FROM {{input}}
