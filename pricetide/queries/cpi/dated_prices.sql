-- Price rows with the date in their file's name, if it has one, and only finite prices.
SELECT row_seq, file_name, product_id, if(isfinite(price), price, NULL) AS price,
       CASE WHEN regexp_full_match(file_name, 'daily_prices_[0-9]{8}\.csv')
                 AND file_name[14:17] <> '0000'
            THEN try_strptime(file_name[14:21], '%Y%m%d')::DATE END AS date
FROM daily_prices
