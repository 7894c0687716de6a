-- uses: basket_pair_counts
with recursive links as (
    from basket_pair_counts
    where pair_baskets >= 3 and 5 * pair_baskets >= baskets_a + baskets_b - pair_baskets
), reachable(stock_code, other) as (
    select distinct stock_code, stock_code from basket_items
    union
    select stock_code, stock_code_b from reachable join links on stock_code_a = other
)
select stock_code, min(other) as family_id, count(*) as family_size,
    (select count(*) from links where stock_code_a = stock_code) as link_count
from reachable
group by stock_code
