SELECT seq, user_id, ad_id, province, city, ts, click_no
FROM numbered_clicks
WHERE click_no <= 100
