-- Reference result in DuckDB over the input tables registered as views by name.
SELECT 'spot_text' AS source_table, source_file, row_no, false AS no_match FROM spot_text WHERE delivery_date = strftime(biz_date, '%Y/%m/%d')
UNION ALL SELECT 'spot_text', source_file, NULL, true FROM spot_text GROUP BY source_file HAVING NOT bool_or(coalesce(delivery_date = strftime(biz_date, '%Y/%m/%d'), false))
UNION ALL SELECT 'intraday_text', source_file, row_no, false FROM intraday_text WHERE trade_date = strftime(biz_date, '%Y/%m/%d')
UNION ALL SELECT 'intraday_text', source_file, NULL, true FROM intraday_text GROUP BY source_file HAVING NOT bool_or(coalesce(trade_date = strftime(biz_date, '%Y/%m/%d'), false))
