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
)
SELECT source_file, row_no, market_ts_jst, area_name, system_price_jpy_per_kwh, area_price_jpy_per_kwh, sell_bid_volume_kwh, buy_bid_volume_kwh, contracted_volume_kwh, sell_block_bid_volume_kwh, sell_block_contract_volume_kwh, buy_block_bid_volume_kwh, buy_block_contract_volume_kwh FROM n_spot
