WITH entries AS (
    SELECT document_id, generate_subscripts(entries, 1)::INTEGER AS rank_position, unnest(entries) AS entry
    FROM (SELECT document_id,
                 json_extract(if(json_valid(document_json), document_json, NULL),
                              '$.top_k_recommendations[*]') AS entries
          FROM recommendation_docs)
), typed AS (
    SELECT document_id, rank_position, if(json_type(entry, 'id') = 'VARCHAR', entry ->> 'id', NULL) AS ticker,
           [if(json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(try_cast(x AS DOUBLE)),
               try_cast(x AS DOUBLE), NULL)
            FOR x IN json_extract(entry, ['$.score', '$.extra_data."P/E Ratio"', '$.extra_data."Market Cap"'])]
               AS numbers
    FROM entries
)
SELECT document_id, rank_position, ticker, numbers[1] AS score, numbers[2] AS pe_ratio, numbers[3] AS market_cap
FROM typed
QUALIFY bool_and(ticker IS NOT NULL AND score IS NOT NULL) OVER (PARTITION BY document_id)
