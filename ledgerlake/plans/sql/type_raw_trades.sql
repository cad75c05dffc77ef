SELECT record_id, dates.filing_date, dates.trade_date, stocks.ticker, stocks.company_name,
       insider_name, title, trade_type, amounts.price, counts.quantity, counts.owned,
       amounts.delta_own,
       coalesce(amounts.value, amounts.price * counts.quantity) AS value,
       CASE WHEN contains(ticker_href, 'secform4url')
             AND prefix(string_split(ticker_href, 'form4url=')[-1], 'http')
            THEN string_split(ticker_href, 'form4url=')[-1]
       END AS form_url,
       source,
       amounts.value IS NULL AND amounts.price * counts.quantity IS NOT NULL AS value_derived
FROM {{cleaned_raw_cells}}
JOIN {{parse_dates}} dates USING (record_id)
JOIN {{split_ticker_company}} stocks USING (record_id)
JOIN {{normalize_trade_types}} USING (record_id)
JOIN {{parse_amounts}} amounts USING (record_id)
JOIN {{parse_share_counts}} counts USING (record_id)
