with months as (
    select country, date_trunc('month', invoice_date)::date as invoice_month,
        sum(quantity * unit_price)::decimal(28, 2) as net_revenue
    from raw_invoice
    group by all
)
select now.*,
    rank() over (market order by now.net_revenue desc)::int as revenue_rank,
    if(sum(now.net_revenue) over market > 0,
        now.net_revenue / sum(now.net_revenue) over market, null)
        ::double as revenue_share,
    if(m.net_revenue > 0, now.net_revenue::double / m.net_revenue - 1, null) as month_growth,
    if(y.net_revenue > 0, now.net_revenue::double / y.net_revenue - 1, null) as year_growth
from months now
left join months m
    on m.country = now.country and m.invoice_month = now.invoice_month - interval 1 month
left join months y
    on y.country = now.country and y.invoice_month = now.invoice_month - interval 1 year
window market as (partition by now.invoice_month)
