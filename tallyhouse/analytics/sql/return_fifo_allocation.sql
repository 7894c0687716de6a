-- uses: fct_invoice_lines
-- Steps through each timeline's returns, tracking how many bought units have been taken back.
with recursive events as (
    select *, sum(greatest(quantity, 0)) over timeline as bought,
        count(*) filter (quantity < 0) over timeline as turn
    from fct_invoice_lines
    where customer_id <> -1 and (
        (transaction_type = 'sale' and quantity > 0 and unit_price > 0)
        or (transaction_type = 'return' and is_merchandise and quantity < 0)
    )
    window timeline as (
        partition by customer_id, stock_code
        order by invoice_ts, quantity < 0, invoice_id, line_number
    )
), taken as (
    select *, 0::hugeint as taken_before, least(-quantity, bought) as taken_after
    from events
    where quantity < 0 and turn = 1
    union all
    select e.*, t.taken_after, least(t.taken_after - e.quantity, e.bought)
    from taken t join events e
        on e.customer_id = t.customer_id and e.stock_code = t.stock_code and e.turn = t.turn + 1
    where e.quantity < 0
)
select t.invoice_id as return_invoice_id, t.line_number as return_line_number,
    p.invoice_id as purchase_invoice_id, p.line_number as purchase_line_number,
    customer_id, stock_code,
    (least(taken_after, p.bought) - greatest(taken_before, p.bought - p.quantity))::bigint as units,
    (units * p.unit_price)::decimal(28, 2) as purchase_value
from taken t join events p using (customer_id, stock_code)
where p.quantity > 0 and units > 0
union all
select invoice_id, line_number, null, null, customer_id, stock_code,
    (taken_before - quantity - taken_after)::bigint as units, null
from taken
where units > 0
