SELECT user_id, ad_id, click_day, seq AS warning_seq, ts AS warning_ts,
    'Click over 100 times today.' AS message
FROM numbered_clicks
WHERE click_no = 101
