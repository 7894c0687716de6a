-- uses: purchases
with last_of_each_moment as (
    from purchases
    where customer_id <> -1
    qualify row_number() over (
        partition by customer_id, stock_code, invoice_ts order by invoice_id desc, line_number desc
    ) = 1
)
select r.invoice_id, r.line_number, r.customer_id, r.stock_code,
    p.invoice_id as purchase_invoice_id, p.line_number as purchase_line_number,
    (r.invoice_date - p.invoice_date)::int as days_to_return,
    (r.unit_price - p.unit_price)::decimal(18, 2) as price_difference
from (from fct_invoice_lines where transaction_type = 'return' and is_merchandise) r
asof left join last_of_each_moment p
    on p.customer_id = r.customer_id and p.stock_code = r.stock_code
    and p.invoice_ts <= r.invoice_ts
