-- Reference result in DuckDB over the input tables registered as views by name.
WITH p AS (SELECT DISTINCT source_name, biz_date, year(biz_date - INTERVAL 3 MONTH) AS fy FROM fetch_log
  WHERE source_name IN ('jepx_spot','jepx_intraday','occto_reserve_ratio','occto_intertie','occto_trunk','occto_generation_unit'))
SELECT source_name, biz_date, fy::INT AS fiscal_year, 'spot_summary_' || fy || '.csv' AS expected_file, 1 AS min_files FROM p WHERE source_name = 'jepx_spot'
UNION ALL SELECT source_name, biz_date, fy::INT, 'intraday_' || fy || '.csv', 1 FROM p WHERE source_name = 'jepx_intraday'
UNION ALL SELECT source_name, biz_date, fy::INT, 'reserve_ratio_' || strftime(biz_date, '%Y%m%d') || '.zip', 1 FROM p WHERE source_name = 'occto_reserve_ratio'
UNION ALL SELECT source_name, biz_date, fy::INT, 'generation-' || strftime(biz_date, '%Y%m%d') || '.csv', 1 FROM p WHERE source_name = 'occto_generation_unit'
UNION ALL SELECT source_name, biz_date, fy::INT, NULL, 1 FROM p WHERE source_name = 'occto_intertie'
UNION ALL SELECT p.source_name, p.biz_date, p.fy::INT, 'trunk-' || strftime(p.biz_date, '%Y%m%d') || '-' || a.code || '-' || a.name || '.csv', 10
  FROM p CROSS JOIN (VALUES ('01', '北海道'), ('02', '東北'), ('03', '東京'), ('04', '中部'), ('05', '北陸'), ('06', '関西'), ('07', '中国'), ('08', '四国'), ('09', '九州'), ('10', '沖縄')) AS a(code, name) WHERE p.source_name = 'occto_trunk'
