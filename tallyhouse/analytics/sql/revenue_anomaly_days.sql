-- uses: country_day_grid
with histories as (
    select *, list_sort(list(net_revenue) over (
        partition by country, isodow(date_day) order by date_day
        rows between 8 preceding and 1 preceding
    )) as history
    from country_day_grid
)
select country, date_day as invoice_day, net_revenue, history[4] as expected_revenue,
    list_sort([abs(v - history[4]) for v in history])[4]::decimal(28, 2) as usual_deviation,
    if(net_revenue > expected_revenue, 'high', 'low') as direction
from histories
where len(history) = 8 and usual_deviation > 0
    and abs(net_revenue - expected_revenue) > 5 * usual_deviation
