-- Every country on every day from the first invoice to the last.
select country, date_day, coalesce(amount, 0)::decimal(28, 2) as net_revenue
from (
    select country, unnest(generate_series(
        (select min(invoice_date)::date from raw_invoice),
        (select max(invoice_date)::date from raw_invoice), interval 1 day
    ))::date as date_day
    from (select distinct country from raw_invoice)
) left join (
    select country, invoice_date::date as date_day, sum(quantity * unit_price) as amount
    from raw_invoice
    group by all
) using (country, date_day)
