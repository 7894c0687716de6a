-- uses: purchases
with visits as (
    select distinct customer_id, invoice_date from purchases where customer_id <> -1
), days as (
    select unnest(generate_series(min(invoice_date), max(invoice_date), interval 1 day))::date
        as date_day
    from visits
)
select date_day,
    count(distinct customer_id) filter (invoice_date = date_day) as active_1,
    count(distinct customer_id) filter (invoice_date > date_day - 7) as active_7,
    count(distinct customer_id) filter (invoice_date > date_day - 30) as active_30,
    count(distinct customer_id) as active_90
from days left join visits on invoice_date between date_day - 89 and date_day
group by date_day
