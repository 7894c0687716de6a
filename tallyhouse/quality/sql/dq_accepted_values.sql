-- uses: dim_products, mart_customer_rfm
select table_name, column_name, found_value, count(*) as row_count,
    if(
        column_name = 'rfm_segment',
        found_value in ('Champions', 'Recent/New', 'At Risk', 'Others'),
        found_value in ('postage', 'fee', 'adjustment', 'charity', 'voucher', 'test', 'other')
            or (table_name = 'dim_products' and found_value = 'merchandise')
    ) as accepted
from (
    select 'stock_code_type', 'product_type', product_type from stock_code_type
    union all select 'stock_code_draft', 'product_type', product_type from stock_code_draft
    union all select 'dim_products', 'product_type', product_type from dim_products
    union all select 'mart_customer_rfm', 'rfm_segment', rfm_segment from mart_customer_rfm
) found(table_name, column_name, found_value)
where found_value is not null
group by table_name, column_name, found_value
