-- uses: customer_month_grid
select *, active_customers / cohort_size as retention,
    sum(revenue) over (partition by cohort_month order by months_since)::decimal(28, 2)
        as cumulative_revenue
from (
    select cohort_month, date_diff('month', cohort_month, invoice_month)::int as months_since,
        count(*) as cohort_size, count(spend) as active_customers,
        coalesce(sum(spend), 0)::decimal(28, 2) as revenue
    from customer_month_grid
    group by all
)
