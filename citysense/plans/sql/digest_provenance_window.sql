-- Provenance with typed dates and the effective end of the publishing window.
SELECT try_cast(trim(data_format_version) AS INTEGER) AS data_format_version,
       project_id,
       try_strptime(data_start_date, '%Y/%m/%d %H:%M:%S') AS data_start_date,
       try_strptime(data_end_date, '%Y/%m/%d %H:%M:%S') AS data_end_date,
       try_strptime(creation_date, '%Y/%m/%d %H:%M:%S') AS creation_date,
       url,
       coalesce(try_strptime(data_end_date, '%Y/%m/%d %H:%M:%S'),
                try_strptime(creation_date, '%Y/%m/%d %H:%M:%S')) AS effective_end
FROM digest_provenance
