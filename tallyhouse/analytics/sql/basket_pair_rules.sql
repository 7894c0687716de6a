-- uses: basket_pair_counts
select *, pair_baskets / baskets_a as confidence_a_to_b,
    pair_baskets / baskets_b as confidence_b_to_a,
    pair_baskets * (select count(distinct invoice_id) from basket_items) / (baskets_a * baskets_b)
        as lift
from basket_pair_counts
where stock_code_a < stock_code_b and pair_baskets >= 5
