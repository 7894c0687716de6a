-- uses: purchases
with bought as (
    select customer_id, stock_code, count(*) over (partition by customer_id) as products
    from purchases
    where customer_id <> -1
    group by customer_id, stock_code
    qualify products >= 5
)
select a.customer_id as customer_a, b.customer_id as customer_b, count(*) as shared_products,
    shared_products / (a.products + b.products - shared_products) as similarity
from bought a join bought b using (stock_code)
where a.customer_id < b.customer_id
group by customer_a, customer_b, a.products, b.products
having 10 * shared_products >= 3 * (a.products + b.products - shared_products)
