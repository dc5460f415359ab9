-- Reference result in DuckDB over the input tables registered as views by name.
WITH i_keep AS (
  SELECT *, coalesce(trade_date = strftime(biz_date, '%Y/%m/%d'), false) AS keep,
         (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) IS NOT NULL AND regexp_full_match(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]{1,18}') AND abs(TRY_CAST(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT)) <= 50000000 THEN (CASE WHEN regexp_full_match(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 1)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 2)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '/', 3)::INT, 0, 0, 0)) WHEN regexp_full_match(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_timestamp(split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 1)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 2)::INT, split_part(regexp_replace(trade_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '-', 3)::INT, 0, 0, 0)) END) + to_minutes((TRY_CAST(regexp_replace(slot_code, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) - 1) * 30) END) AS ts
  FROM intraday_text
), i_bad AS (
  SELECT source_file FROM i_keep GROUP BY source_file
  HAVING NOT bool_or(keep) OR bool_or(keep AND ts IS NULL)
), n_intraday AS (
  SELECT source_file, biz_date, fetched_at, row_no, ts AS market_ts_jst,
         (CASE WHEN regexp_full_match(regexp_replace(open_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(open_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(open_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(open_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(open_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS open_price_jpy_per_kwh, (CASE WHEN regexp_full_match(regexp_replace(high_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(high_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(high_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(high_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(high_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS high_price_jpy_per_kwh, (CASE WHEN regexp_full_match(regexp_replace(low_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(low_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(low_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(low_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(low_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS low_price_jpy_per_kwh, (CASE WHEN regexp_full_match(regexp_replace(close_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(close_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(close_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(close_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(close_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS close_price_jpy_per_kwh, (CASE WHEN regexp_full_match(regexp_replace(average_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(average_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(average_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(average_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(average_price_jpy_per_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS average_price_jpy_per_kwh, (CASE WHEN regexp_full_match(regexp_replace(total_contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(total_contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(total_contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(total_contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(total_contracted_volume_kwh, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS total_contracted_volume_kwh, (CASE WHEN regexp_full_match(regexp_replace(contract_count, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(contract_count, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(contract_count, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '[+-]?(nan|infinity)') THEN (CASE WHEN lower(regexp_replace(contract_count, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) LIKE '%nan%' THEN 'nan'::DOUBLE WHEN regexp_replace(contract_count, '[,]|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END) AS contract_count
  FROM i_keep WHERE keep AND source_file NOT IN (SELECT source_file FROM i_bad)
),
intraday_rej AS (SELECT DISTINCT source_file FROM intraday_text EXCEPT SELECT DISTINCT source_file FROM n_intraday), intraday_find AS (SELECT DISTINCT source_file, 'reject' AS rule, 0 AS ord FROM (SELECT source_file FROM (SELECT DISTINCT source_file FROM intraday_text) WHERE source_file IN (SELECT source_file FROM intraday_rej)) UNION ALL SELECT DISTINCT source_file, 'unique' AS rule, 1 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_intraday' AS source_name, source_file, market_ts_jst, NULL::VARCHAR AS key_part, count(*) AS occurrences FROM n_intraday GROUP BY source_file, market_ts_jst, NULL::VARCHAR HAVING count(*) > 1)) UNION ALL SELECT DISTINCT source_file, 'not_null' AS rule, 2 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_intraday' AS source_name, source_file, 'not_null' AS rule, 'market_ts_jst' AS column_name, count(*) AS violations FROM n_intraday WHERE market_ts_jst IS NULL GROUP BY source_file UNION ALL SELECT 'jepx_intraday' AS source_name, source_file, 'not_null' AS rule, 'average_price_jpy_per_kwh' AS column_name, count(*) AS violations FROM n_intraday WHERE average_price_jpy_per_kwh IS NULL GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'range' AS rule, 3 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_intraday' AS source_name, source_file, 'range' AS rule, 'average_price_jpy_per_kwh' AS column_name, count(*) AS violations FROM n_intraday WHERE average_price_jpy_per_kwh IS NOT NULL AND (isnan(average_price_jpy_per_kwh) OR average_price_jpy_per_kwh < -100 OR average_price_jpy_per_kwh > 500) GROUP BY source_file UNION ALL SELECT 'jepx_intraday' AS source_name, source_file, 'range' AS rule, 'total_contracted_volume_kwh' AS column_name, count(*) AS violations FROM n_intraday WHERE total_contracted_volume_kwh IS NOT NULL AND (isnan(total_contracted_volume_kwh) OR total_contracted_volume_kwh < 0 OR total_contracted_volume_kwh > 1000000000.0) GROUP BY source_file UNION ALL SELECT 'jepx_intraday' AS source_name, source_file, 'range' AS rule, 'contract_count' AS column_name, count(*) AS violations FROM n_intraday WHERE contract_count IS NOT NULL AND (isnan(contract_count) OR contract_count < 0 OR contract_count > 1000000.0) GROUP BY source_file)) UNION ALL SELECT DISTINCT source_file, 'gaps' AS rule, 4 AS ord FROM (SELECT source_file FROM (SELECT 'jepx_intraday' AS source_name, source_file, previous_ts, market_ts_jst, step_minutes FROM (SELECT source_file, lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst) AS previous_ts, market_ts_jst, date_diff('minute', lag(market_ts_jst) OVER (PARTITION BY source_file ORDER BY market_ts_jst), market_ts_jst) AS step_minutes FROM (SELECT DISTINCT source_file, market_ts_jst FROM n_intraday WHERE market_ts_jst IS NOT NULL)) WHERE previous_ts IS NOT NULL AND step_minutes <> 30))), intraday_status AS (SELECT 'jepx_intraday' AS source_name, fs.source_file, CASE WHEN m.rule IS NULL THEN 'pass' ELSE 'fail' END AS status, m.rule AS failed_rule FROM (SELECT DISTINCT source_file FROM intraday_text) fs LEFT JOIN (SELECT source_file, arg_min(rule, ord) AS rule FROM intraday_find GROUP BY source_file) m USING (source_file))
SELECT market_ts_jst, 'jepx_intraday' AS market_code, open_price_jpy_per_kwh, high_price_jpy_per_kwh, low_price_jpy_per_kwh, close_price_jpy_per_kwh, average_price_jpy_per_kwh, total_contracted_volume_kwh, CAST(trunc(coalesce(contract_count, 0)) AS INTEGER) AS contract_count, source_file, fetched_at FROM (SELECT * FROM (SELECT n.*, row_number() OVER (PARTITION BY market_ts_jst ORDER BY fetched_at DESC, source_file DESC, row_no ASC) AS rn FROM n_intraday n WHERE source_file IN (SELECT source_file FROM intraday_status WHERE status = 'pass')) WHERE rn = 1)
