-- Reference result in DuckDB over the input tables registered as views by name.
SELECT source_file, any_value(member_name) AS zip_member, trim(replace(any_value(preamble), '"', '')) AS update_line,
       MAP {'zip_member': any_value(member_name), 'update_line': trim(replace(any_value(preamble), '"', ''))} AS metadata
FROM reserve_text GROUP BY source_file
