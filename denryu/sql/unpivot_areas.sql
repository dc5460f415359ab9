-- Reference result in DuckDB over the input tables registered as views by name.
SELECT s.source_file, s.row_no, a.area_name, a.area_price FROM spot_text s CROSS JOIN LATERAL (VALUES ('北海道', s.area_price_01), ('東北', s.area_price_02), ('東京', s.area_price_03), ('中部', s.area_price_04), ('北陸', s.area_price_05), ('関西', s.area_price_06), ('中国', s.area_price_07), ('四国', s.area_price_08), ('九州', s.area_price_09)) AS a(area_name, area_price)
