-- uses: purchases
select *, bought_quantity >= returned_quantity as is_covered
from (
    select invoice_id, customer_id, stock_code, min(invoice_ts) as return_ts,
        (-sum(quantity))::bigint as returned_quantity
    from classified_lines
    where transaction_type = 'return' and is_merchandise and quantity < 0 and customer_id <> -1
    group by all
) r, lateral (
    select coalesce(sum(quantity), 0)::bigint as bought_quantity
    from purchases p
    where p.customer_id = r.customer_id and p.stock_code = r.stock_code
        and p.invoice_ts between return_ts - interval 720 hours and return_ts
)
