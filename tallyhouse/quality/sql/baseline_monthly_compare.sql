-- uses: accepted_sheet_lines, mart_revenue_monthly
select invoice_month, baseline_revenue, net_revenue,
    (net_revenue - baseline_revenue)::decimal(28, 2) as difference,
    case
        when net_revenue is null then 'missing'
        when baseline_revenue is null then 'extra'
        when abs(difference) <= 0.01 then 'match'
        else 'differs'
    end as status
from (
    select date_trunc('month', invoice_date)::date as invoice_month,
        sum(quantity * unit_price)::decimal(28, 2) as baseline_revenue
    from accepted_sheet_lines
    group by all
) full join mart_revenue_monthly using (invoice_month)
