-- uses: revenue_at_every_grain
select if(invoice_date is null, 'month', 'day') as grain,
    coalesce(invoice_date, invoice_month) as period_start, net_revenue,
    (merchandise_revenue + non_merchandise_revenue)::decimal(28, 2) as split_total,
    (net_revenue - split_total)::decimal(28, 2) as difference, abs(difference) <= 0.01 as passed
from revenue_at_every_grain
where country is null
