with moves as (
    select customer_id, invoice_date as valid_from, max(country) as country
    from raw_invoice
    where customer_id <> -1
    group by customer_id, invoice_date
    qualify max(country) is distinct from
        lag(max(country)) over (partition by customer_id order by invoice_date)
)
select *, row_number() over in_order::int as version_number,
    lead(valid_from) over in_order as valid_to, valid_to is null as is_current
from moves
window in_order as (partition by customer_id order by valid_from)
