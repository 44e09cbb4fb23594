-- uses: distinct_swaps
WITH mentions AS (
    SELECT false AS is_listed, unnest([sell_token, buy_token]) AS shown_symbol,
           lower(unnest([sell_token_address, buy_token_address])) AS token_address, usd_value
    FROM distinct_swaps
    UNION ALL
    SELECT true, unnest([base_token, quote_token]), lower(unnest([base_address, quote_address])), NULL FROM markets
), named AS (
    SELECT *, translate(trim(shown_symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal
    FROM mentions
    WHERE shown_symbol IS NOT NULL AND token_address IS NOT NULL
    QUALIFY bool_or(is_listed) OVER (PARTITION BY normal)
        AND NOT bool_or(is_listed) OVER (PARTITION BY normal, token_address)
)
SELECT token_address, shown_symbol, normal AS listed_token, count(*) AS legs, sum(usd_value) AS usd_value
FROM named
GROUP BY ALL
