WITH scaled AS (
    SELECT *, len([unit FOR unit IN [1e3, 1e6, 1e9, 1e12] IF abs(market_cap) >= unit]) AS divisions
    FROM $read_recommendation_documents
)
SELECT document_id, rank_position, ticker,
       if(score = 0, '-', if(score < 0, '-', '') || abs(score)::VARCHAR::DECIMAL(38, 4)) AS score_text,
       coalesce(if(pe_ratio < 0, '-', '') || abs(pe_ratio)::VARCHAR::DECIMAL(38, 2), '-') AS pe_text,
       if(market_cap <> 0,
          rtrim(rtrim((market_cap / pow(1000, divisions))::VARCHAR::DECIMAL(38, 2)::VARCHAR, '0'), '.')
              || ['', 'K', 'M', 'B', 'T'][divisions + 1],
          '-') AS market_cap_text
FROM scaled
