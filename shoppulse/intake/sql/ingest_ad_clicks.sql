SELECT * FROM parsed_clicks WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT seq, reject_reason FROM parsed_clicks WHERE reject_reason IS NOT NULL
