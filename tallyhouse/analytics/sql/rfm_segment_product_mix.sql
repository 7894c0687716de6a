-- uses: purchases, mart_customer_rfm
select rfm_segment, stock_code, count(distinct customer_id) as buyers,
    sum(line_amount)::decimal(28, 2) as revenue, segment_customers,
    buyers / segment_customers as penetration,
    penetration / (sum(buyers) over (partition by stock_code) / all_customers) as lift
from purchases join (
    select customer_id, rfm_segment, count(*) over () as all_customers,
        count(*) over (partition by rfm_segment) as segment_customers
    from mart_customer_rfm
) using (customer_id)
group by rfm_segment, stock_code, segment_customers, all_customers
