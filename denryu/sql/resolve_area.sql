-- Reference result in DuckDB over the input tables registered as views by name.
SELECT source_file, row_no, (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT AS area_id, (CASE WHEN area_name = '北海道' THEN 1 WHEN area_name = '東北' THEN 2 WHEN area_name = '東京' THEN 3 WHEN area_name = '中部' THEN 4 WHEN area_name = '北陸' THEN 5 WHEN area_name = '関西' THEN 6 WHEN area_name = '中国' THEN 7 WHEN area_name = '四国' THEN 8 WHEN area_name = '九州' THEN 9 WHEN area_name = '沖縄' THEN 10 END)::SMALLINT IS NULL AS unknown FROM reserve_text
