-- uses: purchases
select isodow(invoice_ts)::int as day_of_week, hour(invoice_ts)::int as hour_of_day,
    customer_id = -1 as is_guest, count(*) as line_count,
    sum(line_amount)::decimal(28, 2) as revenue, count(distinct invoice_id) as invoice_count,
    count(distinct invoice_date) as trading_days, max(invoices_that_day) as peak_invoices,
    sum(line_amount)::double / (select sum(line_amount) from purchases) as revenue_share
from (
    select *, count(distinct invoice_id) over (
        partition by invoice_date, hour(invoice_ts), customer_id = -1
    ) as invoices_that_day
    from purchases
)
group by day_of_week, hour_of_day, is_guest
