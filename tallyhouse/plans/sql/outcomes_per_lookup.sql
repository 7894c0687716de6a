-- uses: model_sizes, load_stock_code_lookup
-- What a build with each version of the lookup makes of each model.
with judged as (
    select *,
        unnest((select list({'lookup': source_table, 'passed': passed, 'size': row_count})
            from load_stock_code_lookup), recursive := true),
        exists (from raw_invoice where year(invoice_date) not between 2009 and 2012) as bad_dates,
        model in ('stg_invoices', 'dim_date', 'dim_customers') as needs_no_lookup
    from model_sizes
)
select lookup, model, needs_no_lookup,
    case
        when needs_no_lookup then 'ok'
        when not passed then if(model = 'stock_code_type', 'failed', 'skipped')
        when bad_dates and total is not null
            then if(model = 'fct_invoice_lines', 'failed', 'skipped')
        else 'ok'
    end as status,
    if(status = 'skipped', null, if(model = 'stock_code_type', size, n)) as row_count,
    if(status = 'skipped', null, total)::decimal(28, 2) as amount_total
from judged
