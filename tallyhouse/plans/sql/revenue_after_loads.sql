-- uses: accepted_sheet_lines
-- Revenue per month after a backfill, and per day after reloading four days.
with source as (
    select *,
        invoice_date::date::varchar in ('2011-03-15', '2011-05-10', '2011-08-16', '2011-12-09')
            as is_reloaded
    from (from raw_invoice union all by name from accepted_sheet_lines)
), loaded as (
    select *, 'backfill' as load, date_trunc('month', invoice_date)::date as period
    from source where sheet_name is not null
    union all
    select *, 'days', invoice_date::date from source where is_reloaded = (sheet_name is not null)
), lines as (
    select loaded.*, product_type, quantity * unit_price as amount,
        invoice_id like 'C%' as is_return
    from loaded left join stock_code_type listed on listed.stock_code = translate(
        trim(loaded.stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
)
select load, period,
    sum(if(is_return, 0, amount))::decimal(28, 2) as gross_revenue,
    sum(if(is_return, -amount, 0))::decimal(28, 2) as cancelled_revenue,
    sum(amount)::decimal(28, 2) as net_revenue,
    sum(if(product_type is null, amount, 0))::decimal(28, 2) as merchandise_revenue,
    sum(if(product_type is null, 0, amount))::decimal(28, 2) as non_merchandise_revenue,
    count(distinct invoice_id) as total_invoice_count,
    count(distinct invoice_id) filter (is_return) as cancelled_invoice_count,
    sum(if(not is_return and coalesce(product_type = 'adjustment', unit_price = 0), quantity, 0))
        ::bigint as adjustment_quantity
from lines
group by all
