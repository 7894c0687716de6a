-- uses: country_day_grid
select *,
    sum(net_revenue) over (days rows 6 preceding)::decimal(28, 2) as net_7_days,
    sum(net_revenue) over (days rows 27 preceding)::decimal(28, 2) as net_28_days,
    sum(net_revenue) over (partition by country, last_day(date_day) order by date_day)
        ::decimal(28, 2) as month_to_date,
    sum(net_revenue) over (partition by country, year(date_day) order by date_day)
        ::decimal(28, 2) as year_to_date,
    lag(net_revenue, 364, 0) over days as net_prior_year
from country_day_grid
window days as (partition by country order by date_day)
qualify year(date_day) between 2009 and 2012
