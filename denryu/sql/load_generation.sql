-- Reference result in DuckDB over the input tables registered as views by name.
WITH generation_cells AS (
  SELECT t.*, u.i, t.slot_labels[u.i] AS clock_label,
         CASE WHEN u.i <= len(t.slot_values) THEN t.slot_values[u.i] END AS value_text
  FROM generation_text t, LATERAL (SELECT unnest(range(1, len(t.slot_labels) + 1)) AS i) u
), generation_slots AS (
  SELECT * , (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) IS NOT NULL AND (CASE WHEN NOT regexp_full_match(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{2}:[0-9]{2}') THEN NULL WHEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) = 24 AND TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) = 0 THEN 1440 WHEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) <= 23 AND TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) <= 59 THEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) * 60 + TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) END) IS NOT NULL THEN (CASE WHEN regexp_full_match(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(target_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) + to_minutes((CASE WHEN NOT regexp_full_match(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{2}:[0-9]{2}') THEN NULL WHEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) = 24 AND TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) = 0 THEN 1440 WHEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) <= 23 AND TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) <= 59 THEN TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1, 2) AS INT) * 60 + TRY_CAST(substr(regexp_replace(replace(clock_label, '[kWh]', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 4, 2) AS INT) END)) END) AS ts FROM generation_cells
  WHERE regexp_full_match(clock_label, '[0-9]{2}:[0-9]{2}\[kWh\]')
), generation_bad AS (
  SELECT source_file FROM generation_text EXCEPT SELECT source_file FROM generation_slots
  UNION SELECT source_file FROM generation_slots WHERE ts IS NULL
), n_generation AS (
  SELECT source_file, biz_date, fetched_at, row_no, ts AS market_ts_jst, area_name, plant_code || '|' || unit_name AS asset_code, unit_name AS asset_name, plant_code, plant_name, unit_name, source_type, (CASE WHEN regexp_full_match(regexp_replace(daily_total_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(daily_total_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(daily_total_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(daily_total_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(daily_total_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS daily_total_kwh, (CASE WHEN regexp_full_match(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9]{1,2}:[0-9]{1,2}') THEN try(make_timestamp((regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).y::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mo::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).d::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).h::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mi::INT, 0)) WHEN regexp_full_match(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9]{1,2}:[0-9]{1,2}') THEN try(make_timestamp((regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).y::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mo::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).d::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).h::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mi::INT, 0)) END) AS updated_at_jst,
         (CASE WHEN regexp_full_match(regexp_replace(value_text, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_text, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(value_text, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(value_text, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(value_text, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS generation_kwh
  FROM generation_slots WHERE source_file NOT IN (SELECT source_file FROM generation_bad)
),
generation_rej AS (SELECT DISTINCT source_file FROM generation_text EXCEPT SELECT DISTINCT source_file FROM n_generation), generation_find AS (SELECT DISTINCT source_file, 'reject' AS rule, 0 AS ord FROM (SELECT source_file FROM (SELECT DISTINCT source_file FROM generation_text) WHERE source_file IN (SELECT source_file FROM generation_rej)) UNION ALL SELECT DISTINCT source_file, 'unique' AS rule, 1 AS ord FROM (SELECT source_file FROM (SELECT 'occto_generation_unit' AS source_name, source_file, market_ts_jst, asset_code AS key_part, count(*) AS occurrences FROM n_generation GROUP BY source_file, market_ts_jst, asset_code HAVING count(*) > 1)) UNION ALL SELECT DISTINCT source_file, 'not_null' AS rule, 2 AS ord FROM (SELECT source_file FROM (SELECT 'occto_generation_unit' AS source_name, source_file, 'not_null' AS rule, 'market_ts_jst' AS column_name, count(*) AS violations FROM n_generation WHERE market_ts_jst IS NULL GROUP BY source_file UNION ALL SELECT 'occto_generation_unit' AS source_name, source_file, 'not_null' AS rule, 'asset_code' AS column_name, count(*) AS violations FROM n_generation WHERE asset_code IS NULL OR asset_code = '' GROUP BY source_file UNION ALL SELECT 'occto_generation_unit' AS source_name, source_file, 'not_null' AS rule, 'plant_code' AS column_name, count(*) AS violations FROM n_generation WHERE plant_code IS NULL OR plant_code = '' GROUP BY source_file UNION ALL SELECT 'occto_generation_unit' AS source_name, source_file, 'not_null' AS rule, 'plant_name' AS column_name, count(*) AS violations FROM n_generation WHERE plant_name IS NULL OR plant_name = '' GROUP BY source_file UNION ALL SELECT 'occto_generation_unit' AS source_name, source_file, 'not_null' AS rule, 'unit_name' AS column_name, count(*) AS violations FROM n_generation WHERE unit_name IS NULL OR unit_name = '' GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'range' AS rule, 3 AS ord FROM (SELECT source_file FROM (SELECT 'occto_generation_unit' AS source_name, source_file, 'range' AS rule, 'generation_kwh' AS column_name, count(*) AS violations FROM n_generation WHERE generation_kwh IS NOT NULL AND (isnan(generation_kwh) OR generation_kwh < 0 OR generation_kwh > 100000000.0) GROUP BY source_file UNION ALL SELECT 'occto_generation_unit' AS source_name, source_file, 'range' AS rule, 'daily_total_kwh' AS column_name, count(*) AS violations FROM n_generation WHERE daily_total_kwh IS NOT NULL AND (isnan(daily_total_kwh) OR daily_total_kwh < 0 OR daily_total_kwh > 2000000000.0) GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'gaps' AS rule, 4 AS ord FROM (SELECT source_file FROM (SELECT 'occto_generation_unit' AS source_name, source_file, previous_ts, market_ts_jst, step_minutes FROM (SELECT source_file, lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst) AS previous_ts, market_ts_jst, date_diff('minute', lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst), market_ts_jst) AS step_minutes FROM (SELECT DISTINCT source_file, market_ts_jst FROM n_generation WHERE market_ts_jst IS NOT NULL)) WHERE previous_ts IS NOT NULL AND step_minutes <> 30)) UNION ALL SELECT DISTINCT source_file, 'unknown_area' AS rule, 5 AS ord FROM (SELECT source_file FROM n_generation WHERE (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT IS NULL) UNION ALL SELECT DISTINCT source_file, 'constraint' AS rule, 6 AS ord FROM (SELECT source_file FROM n_generation WHERE asset_code IS NULL)), generation_status AS (SELECT 'occto_generation_unit' AS source_name, fs.source_file, CASE WHEN m.rule IS NULL THEN 'pass' ELSE 'fail' END AS status, m.rule AS failed_rule FROM (SELECT DISTINCT source_file FROM generation_text) fs LEFT JOIN (SELECT source_file, arg_min(rule, ord) AS rule FROM generation_find GROUP BY source_file) m USING (source_file))
SELECT market_ts_jst, asset_code, (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT AS area_id, generation_kwh, daily_total_kwh, updated_at_jst, source_file, fetched_at FROM (SELECT * FROM (SELECT n.*, row_number() OVER (PARTITION BY market_ts_jst, asset_code ORDER BY fetched_at DESC, source_file DESC, row_no ASC) AS rn FROM n_generation n WHERE source_file IN (SELECT source_file FROM generation_status WHERE status = 'pass')) WHERE rn = 1)
