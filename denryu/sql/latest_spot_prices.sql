-- Reference result in DuckDB over the input tables registered as views by name.
WITH s_keep AS (
  SELECT *, coalesce(delivery_date = strftime(biz_date, '%Y/%m/%d'), false) AS keep,
         (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) IS NOT NULL AND regexp_full_match(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]{1,18}') AND abs(TRY_CAST(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT)) <= 50000000 THEN (CASE WHEN regexp_full_match(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(delivery_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) + to_minutes((TRY_CAST(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) - 1) * 30) END) AS ts
  FROM spot_text
), s_bad AS (
  SELECT source_file FROM s_keep GROUP BY source_file
  HAVING NOT bool_or(keep) OR bool_or(keep AND ts IS NULL)
), n_spot AS (
  SELECT k.source_file, k.biz_date, k.fetched_at, k.row_no, k.ts AS market_ts_jst, a.area_name,
         (CASE WHEN regexp_full_match(regexp_replace(k.system_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.system_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.system_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.system_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.system_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS system_price_jpy_per_kwh,
         (CASE WHEN regexp_full_match(regexp_replace(a.area_price, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(a.area_price, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(a.area_price, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(a.area_price, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(a.area_price, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS area_price_jpy_per_kwh,
         (CASE WHEN regexp_full_match(regexp_replace(k.sell_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.sell_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.sell_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.sell_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.sell_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS sell_bid_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.buy_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.buy_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.buy_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.buy_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.buy_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS buy_bid_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS contracted_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.sell_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.sell_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.sell_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.sell_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.sell_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS sell_block_bid_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.sell_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.sell_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.sell_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.sell_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.sell_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS sell_block_contract_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.buy_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.buy_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.buy_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.buy_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.buy_block_bid_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS buy_block_bid_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(k.buy_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(k.buy_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(k.buy_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(k.buy_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(k.buy_block_contract_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS buy_block_contract_volume_kwh
  FROM s_keep k
  CROSS JOIN LATERAL (VALUES ('北海道', k.area_price_01), ('東北', k.area_price_02), ('東京', k.area_price_03), ('中部', k.area_price_04), ('北陸', k.area_price_05), ('関西', k.area_price_06), ('中国', k.area_price_07), ('四国', k.area_price_08), ('九州', k.area_price_09)) AS a(area_name, area_price)
  WHERE k.keep AND k.source_file NOT IN (SELECT source_file FROM s_bad)
),
spot_rej AS (SELECT DISTINCT source_file FROM spot_text EXCEPT SELECT DISTINCT source_file FROM n_spot), spot_find AS (SELECT DISTINCT source_file, 'reject' AS rule, 0 AS ord FROM (SELECT source_file FROM (SELECT DISTINCT source_file FROM spot_text) WHERE source_file IN (SELECT source_file FROM spot_rej)) UNION ALL SELECT DISTINCT source_file, 'unique' AS rule, 1 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_spot' AS source_name, source_file, market_ts_jst, area_name AS key_part, count(*) AS occurrences FROM n_spot GROUP BY source_file, market_ts_jst, area_name HAVING count(*) > 1)) UNION ALL SELECT DISTINCT source_file, 'not_null' AS rule, 2 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_spot' AS source_name, source_file, 'not_null' AS rule, 'market_ts_jst' AS column_name, count(*) AS violations FROM n_spot WHERE market_ts_jst IS NULL GROUP BY source_file UNION ALL SELECT 'jepx_spot' AS source_name, source_file, 'not_null' AS rule, 'area_name' AS column_name, count(*) AS violations FROM n_spot WHERE area_name IS NULL OR area_name = '' GROUP BY source_file UNION ALL SELECT 'jepx_spot' AS source_name, source_file, 'not_null' AS rule, 'system_price_jpy_per_kwh' AS column_name, count(*) AS violations FROM n_spot WHERE system_price_jpy_per_kwh IS NULL GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'range' AS rule, 3 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_spot' AS source_name, source_file, 'range' AS rule, 'system_price_jpy_per_kwh' AS column_name, count(*) AS violations FROM n_spot WHERE system_price_jpy_per_kwh IS NOT NULL AND (isnan(system_price_jpy_per_kwh) OR system_price_jpy_per_kwh < -100 OR system_price_jpy_per_kwh > 500) GROUP BY source_file UNION ALL SELECT 'jepx_spot' AS source_name, source_file, 'range' AS rule, 'area_price_jpy_per_kwh' AS column_name, count(*) AS violations FROM n_spot WHERE area_price_jpy_per_kwh IS NOT NULL AND (isnan(area_price_jpy_per_kwh) OR area_price_jpy_per_kwh < -100 OR area_price_jpy_per_kwh > 500) GROUP BY source_file UNION ALL SELECT 'jepx_spot' AS source_name, source_file, 'range' AS rule, 'contracted_volume_kwh' AS column_name, count(*) AS violations FROM n_spot WHERE contracted_volume_kwh IS NOT NULL AND (isnan(contracted_volume_kwh) OR contracted_volume_kwh < 0 OR contracted_volume_kwh > 1000000000.0) GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'gaps' AS rule, 4 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_spot' AS source_name, source_file, previous_ts, market_ts_jst, step_minutes FROM (SELECT source_file, lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst) AS previous_ts, market_ts_jst, date_diff('minute', lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst), market_ts_jst) AS step_minutes FROM (SELECT DISTINCT source_file, market_ts_jst FROM n_spot WHERE market_ts_jst IS NOT NULL)) WHERE previous_ts IS NOT NULL AND step_minutes <> 30)) UNION ALL SELECT DISTINCT source_file, 'unknown_area' AS rule, 5 AS ord FROM (SELECT source_file FROM n_spot WHERE (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT IS NULL)), spot_status AS (SELECT 'jepx_spot' AS source_name, fs.source_file, CASE WHEN m.rule IS NULL THEN 'pass' ELSE 'fail' END AS status, m.rule AS failed_rule FROM (SELECT DISTINCT source_file FROM spot_text) fs LEFT JOIN (SELECT source_file, arg_min(rule, ord) AS rule FROM spot_find GROUP BY source_file) m USING (source_file)), facts AS (SELECT market_ts_jst, 'jepx_spot' AS market_code, (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT AS area_id, area_name, system_price_jpy_per_kwh, area_price_jpy_per_kwh, sell_bid_volume_kwh, buy_bid_volume_kwh, contracted_volume_kwh, sell_block_bid_volume_kwh, sell_block_contract_volume_kwh, buy_block_bid_volume_kwh, buy_block_contract_volume_kwh, source_file, fetched_at FROM (SELECT * FROM (SELECT n.*, row_number() OVER (PARTITION BY market_ts_jst, area_name ORDER BY fetched_at DESC, source_file DESC, row_no ASC) AS rn FROM n_spot n WHERE source_file IN (SELECT source_file FROM spot_status WHERE status = 'pass')) WHERE rn = 1))
SELECT area_name, market_ts_jst, area_price_jpy_per_kwh FROM facts ORDER BY market_ts_jst DESC, area_id LIMIT 48
