with moments as (
    select customer_id, invoice_date, invoice_date > interval 60 minutes
        + lag(invoice_date) over (partition by customer_id order by invoice_date) as follows_pause
    from (select distinct customer_id, invoice_date from raw_invoice where customer_id <> -1)
), numbered as (
    select *, count(*) filter (follows_pause) over (partition by customer_id order by invoice_date)
        as pauses
    from moments
)
select customer_id, min(invoice_date) as session_start, max(invoice_date) as session_end,
    count(distinct invoice_id) as invoice_count, count(*) as line_count,
    sum(quantity * unit_price)::decimal(28, 2) as net_revenue
from raw_invoice join numbered using (customer_id, invoice_date)
group by customer_id, pauses
