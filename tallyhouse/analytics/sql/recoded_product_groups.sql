-- uses: classified_lines
with recursive sold as (
    select stock_code, max(invoice_ts) as last_sold, sum(line_amount) as revenue,
        translate(trim(description, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            as name
    from classified_lines
    where transaction_type = 'sale' and quantity > 0 and unit_price > 0
    group by all
), links as (
    select stock_code as code, min(stock_code) over (partition by name) as other
    from sold
    where name <> ''
), reached(root, code) as (
    select stock_code, stock_code from sold anti join links on code = stock_code and other < code
    union
    select root, other
    from reached join (from links union select other, code from links) using (code)
), members as (
    select code as stock_code, min(root) as root from reached group by code
)
select stock_code, current_code, group_size, group_revenue
from members join (
    select root, first(stock_code order by last_sold desc, stock_code) as current_code,
        count(distinct stock_code) as group_size, sum(revenue)::decimal(28, 2) as group_revenue
    from members join sold using (stock_code)
    group by root
) using (root)
