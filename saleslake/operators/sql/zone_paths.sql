SELECT ds, strftime(ds, '%Y') AS year, strftime(ds, '%m') AS month, strftime(ds, '%d') AS day,
       'raw/sales/' || strftime(ds, '%Y-%m-%d') || '/sales_' || strftime(ds, '%Y-%m-%d') || '.json' AS raw_path,
       'stg/sales/' || strftime(ds, '%Y-%m-%d') || '/sales_' || strftime(ds, '%Y-%m-%d') || '.avro' AS stg_path,
       'src1/sales/v1/year=' || strftime(ds, '%Y') || '/month=' || strftime(ds, '%m') || '/day=' || strftime(ds, '%d')
         || '/sales_' || strftime(ds, '%Y-%m-%d') || '.avro' AS lake_path
FROM (SELECT DISTINCT ds FROM raw_files)
