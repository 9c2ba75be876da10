SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       count(*) AS facts,
       count(*) FILTER (WHERE date_diff('day', order_created_date, CAST(load_dttm AS DATE)) > 10) AS late_facts,
       count(*) FILTER (WHERE date_diff('day', order_created_date, CAST(load_dttm AS DATE)) > 10) / count(*) AS late_share,
       max(date_diff('day', order_created_date, CAST(load_dttm AS DATE))) AS max_delay_days
FROM f_order
GROUP BY 1
