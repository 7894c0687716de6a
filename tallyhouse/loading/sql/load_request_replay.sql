-- uses: accepted_sheet_lines
-- A day holds its raw rows until the first request that covers it, and the sheets' from then on.
with steps as (
    select request_id, row_number() over (order by requested_at, request_id) as step,
        case when regexp_full_match(date_arg, '\d{4}-\d\d-\d\d') and date_arg >= '0001'
            then try_cast(date_arg as date) end as day,
        case
            when is_backfill and date_arg is null then 'backfill'
            when not is_backfill and day is not null then 'date'
            else 'refused'
        end as outcome
    from load_requests
), days as (
    select invoice_date::date as day, sheet_name is not null as is_source, count(*) as n,
        sum(quantity * unit_price) as amount
    from (from raw_invoice union all by name from accepted_sheet_lines)
    group by all
), switched as (
    select *, (
        select coalesce(min(step), 1e9) from steps s
        where outcome = 'backfill' or (outcome = 'date' and s.day = days.day)
    ) as first_step
    from days
)
select request_id, outcome,
    (
        select coalesce(sum(n), 0) from switched d
        where (outcome = 'backfill' or (outcome = 'date' and d.day = s.day))
            and is_source = (first_step < step)
    )::bigint as rows_deleted,
    (
        select coalesce(sum(n), 0) from switched d
        where (outcome = 'backfill' or (outcome = 'date' and d.day = s.day)) and is_source
    )::bigint as rows_inserted,
    (select coalesce(sum(n), 0) from switched where is_source = (first_step <= step))::bigint
        as rows_after,
    (select coalesce(sum(amount), 0) from switched where is_source = (first_step <= step))
        ::decimal(28, 2) as amount_after
from steps s
