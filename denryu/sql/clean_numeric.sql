-- Reference result in DuckDB over the input tables registered as views by name.
SELECT source_file, row_no, (CASE WHEN regexp_full_match(regexp_replace(actual_flow_mw, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(actual_flow_mw, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(actual_flow_mw, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(actual_flow_mw, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(actual_flow_mw, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS actual_flow_mw FROM intertie_text
