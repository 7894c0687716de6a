-- uses: basket_items
-- Each pair stands here in both directions.
select a.stock_code as stock_code_a, b.stock_code as stock_code_b, count(*) as pair_baskets,
    a.baskets as baskets_a, b.baskets as baskets_b
from basket_items a join basket_items b using (invoice_id)
where a.stock_code <> b.stock_code
group by all
