SELECT
    order_id,
    create_ts + INTERVAL 900 SECOND AS deadline_ts,
    if(pay_ts <= deadline_ts, 'order payed successfully', 'order timeout') AS message
FROM order_milestones
WHERE first_event = 'create'
