CASE WHEN regexp_full_match(market_cap, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN TRY_CAST(trunc(TRY_CAST(trim(market_cap) AS DECIMAL(38, 18))) AS BIGINT)
END
