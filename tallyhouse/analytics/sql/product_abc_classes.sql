-- uses: classified_lines
with products as (
    select stock_code, sum(line_amount)::decimal(28, 2) as net_revenue
    from classified_lines
    where is_merchandise
    group by stock_code
), ranked as (
    select stock_code, row_number() over best_first as revenue_rank,
        sum(net_revenue) over best_first as so_far, sum(net_revenue) over () as total
    from products
    where net_revenue > 0
    window best_first as (order by net_revenue desc, stock_code)
)
select stock_code, net_revenue, revenue_rank, so_far::double / total as cumulative_share,
    case
        when (so_far - net_revenue) * 100 < total * 80 then 'A'
        when (so_far - net_revenue) * 100 < total * 95 then 'B'
        else 'C'
    end as abc_class
from products left join ranked using (stock_code)
