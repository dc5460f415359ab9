-- Reference result in DuckDB over the input tables registered as views by name.
SELECT line_name, (CASE WHEN line_name = '北海道・本州間電力連系設備' THEN '北海道' WHEN line_name = '相馬双葉幹線' THEN '東北' WHEN line_name = '周波数変換設備' THEN '東京' WHEN line_name = '三重東近江線' THEN '中部' WHEN line_name = '南福光連系所・南福光変電所の連系設備' THEN '中部' WHEN line_name = '越前嶺南線' THEN '北陸' WHEN line_name = '西播東岡山線・山崎智頭線' THEN '関西' WHEN line_name = '阿南紀北直流幹線' THEN '四国' WHEN line_name = '本四連系線' THEN '中国' WHEN line_name = '関門連系線' THEN '中国' WHEN line_name = '北陸フェンス' THEN '中部' END) AS from_area_name, (CASE WHEN line_name = '北海道・本州間電力連系設備' THEN '東北' WHEN line_name = '相馬双葉幹線' THEN '東京' WHEN line_name = '周波数変換設備' THEN '中部' WHEN line_name = '三重東近江線' THEN '関西' WHEN line_name = '南福光連系所・南福光変電所の連系設備' THEN '北陸' WHEN line_name = '越前嶺南線' THEN '関西' WHEN line_name = '西播東岡山線・山崎智頭線' THEN '中国' WHEN line_name = '阿南紀北直流幹線' THEN '関西' WHEN line_name = '本四連系線' THEN '四国' WHEN line_name = '関門連系線' THEN '九州' WHEN line_name = '北陸フェンス' THEN '北陸' END) AS to_area_name FROM (SELECT DISTINCT line_name FROM intertie_text)
