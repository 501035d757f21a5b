SELECT file_path, replace(regexp_extract(file_path, '([^/]*)$', 1), '.json', '.avro') AS staged_name
FROM raw_files
