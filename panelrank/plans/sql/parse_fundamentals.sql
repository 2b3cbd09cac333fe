WITH fields AS (
    SELECT ticker, key, if(json_valid(info_json), info_json, NULL)::JSON -> key AS value
    FROM (SELECT *, unnest(['longName', 'shortName', 'sector', 'industry',
                            'marketCap', 'trailingPE', 'trailingEps']) AS key
          FROM company_info)
), typed AS (
    SELECT ticker, key,
           if(json_type(value) = 'VARCHAR', value ->> '$', NULL) AS text,
           if(json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(value AS DOUBLE), NULL) AS number
    FROM fields
)
SELECT ticker,
       coalesce(max(text) FILTER (key = 'longName'), max(text) FILTER (key = 'shortName'), 'N/A') AS company,
       max(number) FILTER (key = 'marketCap' AND isfinite(number)) AS market_cap,
       max(number) FILTER (key = 'trailingPE' AND isfinite(number)) AS pe_ratio,
       max(number) FILTER (key = 'trailingEps' AND isfinite(number)) AS eps,
       coalesce(max(text) FILTER (key = 'sector'), 'N/A') AS sector,
       coalesce(max(text) FILTER (key = 'industry'), 'N/A') AS industry
FROM ticker_lists LEFT JOIN typed USING (ticker)
GROUP BY ticker
