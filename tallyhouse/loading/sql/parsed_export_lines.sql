with split as (
    select *,
        regexp_extract(
            line_text || ',', '^' || repeat('("(?:[^"]|"")*"|[^",\r\n]*),', 8) || '$',
            ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']
        ) as m,
        list_transform(
            [m['a'], m['b'], m['c'], m['d'], m['e'], m['f'], m['g'], m['h']],
            lambda x: nullif(if(x like '"%', replace(x[2:-2], '""', '"'), x), '')
        ) as cells
    from (select distinct * from export_lines)
), judged as (
    select *,
        case
            when line_text in (
                '', 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country'
            ) then 'skipped'
            when cells[1] is not null and cells[2] is not null and cells[8] is not null
                and regexp_full_match(cells[4], '-?\d{1,18}')
                and strftime(try_cast(cells[5] as timestamp), '%Y-%m-%d %H:%M:%S') = cells[5]
                and length(cells[5]) = 19 and cells[5] >= '0001'
                and regexp_full_match(cells[6], '-?\d{1,7}(\.\d{1,20})?')
                and regexp_full_match(coalesce(cells[7], '0'), '\d{1,18}(\.0)?')
                then 'loaded'
            else 'rejected'
        end as status,
        if(status = 'loaded', cells, null) as good
    from split
)
select file_name, line_no, status, good[1] as invoice_id, good[2] as stock_code,
    good[3] as description, good[4]::bigint as quantity, good[5]::timestamp as invoice_date,
    round(good[6]::decimal(30, 20), 2)::decimal(10, 2) as unit_price,
    split_part(good[7], '.', 1)::bigint as customer_id, good[8] as country,
    exported_at as _loaded_at
from judged
