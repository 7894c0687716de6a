-- uses: basket_items
with recursive total as (
    select count(distinct invoice_id) as n, greatest(20, (n + 499) // 500) as needed
    from basket_items
), held(codes, invoice_id, basket_count) as (
    select [stock_code], invoice_id, baskets
    from basket_items
    where baskets >= (select needed from total)
    union all
    select list_append(codes, stock_code), invoice_id,
        count(*) over (partition by codes, stock_code) as together
    from held join basket_items using (invoice_id)
    where stock_code > codes[-1]
    qualify together >= (select needed from total)
)
select array_to_string(codes, '|') as stock_codes, len(codes)::int as set_size, basket_count,
    basket_count / (select n from total) as support
from (select distinct codes, basket_count from held where len(codes) > 1)
