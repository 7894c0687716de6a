-- uses: classified_lines
with edited as (
    select
        translate(trim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            as code,
        min(product_type) as listed_type
    from stock_code_draft
    where product_type in ('postage', 'fee', 'adjustment', 'charity', 'voucher', 'test', 'other')
    group by code
    having count(distinct product_type) = 1
), compared as (
    select date_trunc('month', invoice_date)::date as invoice_month, stock_code, line_amount,
        transaction_type as old_type,
        if(
            invoice_id like 'C%', 'return',
            coalesce(listed_type, if(unit_price = 0, 'adjustment', 'sale'))
        ) as new_type,
        is_merchandise as was_merchandise, listed_type is null as is_merchandise
    from classified_lines left join edited on stock_code = code
)
select invoice_month, stock_code, old_type, new_type, was_merchandise, is_merchandise,
    count(*) as line_count, sum(line_amount)::decimal(28, 2) as net_revenue
from compared
where old_type <> new_type or was_merchandise <> is_merchandise
group by all
