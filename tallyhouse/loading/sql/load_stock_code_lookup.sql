with entries as (
    select *, count(*) over (partition by source_table, stock_code) as copies
    from (
        select 'stock_code_type' as source_table, * from stock_code_type
        union all
        select 'stock_code_draft', * from stock_code_draft
    )
)
select source_table, count(copies) as row_count,
    count(copies) - count(stock_code) as null_codes,
    count(copies) - count(product_type) as null_types,
    count(distinct stock_code) filter (copies > 1) as repeated_codes,
    count(distinct product_type) filter (
        product_type not in ('postage', 'fee', 'adjustment', 'charity', 'voucher', 'test', 'other')
    ) as unknown_types,
    null_codes + null_types + repeated_codes + unknown_types = 0 as passed
from (values ('stock_code_type'), ('stock_code_draft')) versions(source_table)
left join entries using (source_table)
group by source_table
