-- Coins whose symbol contains 'AU', ignoring case.
SELECT coin_id, symbol, source FROM coins WHERE symbol ILIKE '%AU%'
