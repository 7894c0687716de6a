-- uses: customer_month_grid
select invoice_month,
    case
        when invoice_month = cohort_month then 'new'
        when spend is null then 'lapsed'
        when earlier_spend is null then 'reactivated'
        else 'retained'
    end as stage,
    count(*) as customer_count, coalesce(sum(spend), 0)::decimal(28, 2) as revenue,
    coalesce(sum(earlier_spend), 0)::decimal(28, 2) as previous_revenue
from (
    select *, lag(spend) over (partition by customer_id order by invoice_month) as earlier_spend
    from customer_month_grid
)
where coalesce(spend, earlier_spend) is not null
group by all
