-- uses: purchases
select window_start, stock_code, sum(quantity)::bigint as units,
    sum(line_amount)::decimal(28, 2) as revenue,
    row_number() over (partition by window_start order by units desc, stock_code)::int as units_rank
from (select *, invoice_date - unnest(range(7))::int as window_start from purchases)
group by window_start, stock_code
qualify units_rank <= 10
