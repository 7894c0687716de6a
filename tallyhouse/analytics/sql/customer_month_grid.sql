-- uses: purchases
-- Every account customer in every month from their first purchase to anyone's last.
with active as (
    select customer_id, invoice_month, sum(line_amount) as spend
    from purchases
    where customer_id <> -1
    group by all
)
from (
    select customer_id, min(invoice_month) as cohort_month, unnest(generate_series(
        min(invoice_month), (select max(invoice_month) from active), interval 1 month
    ))::date as invoice_month
    from active
    group by customer_id
) left join active using (customer_id, invoice_month)
