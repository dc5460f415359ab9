-- Reference result in DuckDB over the input tables registered as views by name.
SELECT 'trunk_line' AS asset_type, source_file, row_no, area_name || '|' || voltage || '|' || line_name AS asset_code FROM trunk_text UNION ALL SELECT 'generation_unit', source_file, row_no, plant_code || '|' || unit_name FROM generation_text
