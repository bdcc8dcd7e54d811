SELECT * FROM parsed_behaviors WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT seq, reject_reason FROM parsed_behaviors WHERE reject_reason IS NOT NULL
