-- uses: purchases
-- Worked in whole cents.
with sales as (
    select invoice_month, stock_code, sum(quantity) as q, (sum(line_amount) * 100)::hugeint as r
    from purchases
    group by all
), compared as (
    select invoice_month, now.r as r1, earlier.r as r0,
        (2 * earlier.r * now.q + earlier.q) // (2 * earlier.q) as v
    from sales now full join (
        select * replace ((invoice_month + interval 1 year)::date as invoice_month) from sales
    ) earlier using (invoice_month, stock_code)
), cents as (
    select invoice_month, sum(r0) as prior_revenue, sum(v - r0) as volume_effect,
        sum(r1 - v) as price_effect, sum(r1) filter (r0 is null) as new_product_effect,
        sum(-r0) filter (r1 is null) as lost_product_effect, sum(r1) as current_revenue
    from compared
    group by invoice_month
    having count(r0) > 0 and count(r1) > 0
)
select invoice_month,
    (coalesce(columns(* exclude (invoice_month)), 0)::decimal(28, 0) * 0.01)::decimal(28, 2)
from cents
