-- uses: purchases
select invoice_id, line_number, stock_code, quantity, unit_price, median_price,
    (quantity * (unit_price - median_price))::decimal(28, 2) as excess_amount
from purchases join (
    select stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] as median_price
    from purchases
    group by stock_code
) using (stock_code)
where unit_price > 10 * median_price or 10 * unit_price < median_price
