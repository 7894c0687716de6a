with days as (
    select unnest(generate_series(
        make_date(least(year(min(invoice_date)), 2009), 1, 1),
        make_date(greatest(year(max(invoice_date)), 2012), 12, 31),
        interval 1 day
    )) as d
    from raw_invoice
)
select d::date as date_day, year(d)::int as year, quarter(d)::int as quarter,
    month(d)::int as month, date_trunc('month', d)::date as month_start_date,
    monthname(d) as month_name, weekofyear(d)::int as week_of_year,
    dayofyear(d)::int as day_of_year, day(d)::int as day_of_month, isodow(d)::int as day_of_week,
    dayname(d) as day_name, isodow(d) >= 6 as is_weekend
from days
